"""Find benchmark passages in documents with a prefix-filtered set join.

An item's windows (runs of ``window`` words, or all words of a shorter item) are sets of word
shingles. A document can only contain a window if it contains each of the window's shingles,
so the rarest one is all that has to be joined. Its place fixes where the window would start;
the window must fit there, and its words are then compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.session import materialize, read_table

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # A-Z are in lower case by then
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHINGLE = 3
#: Up to this many joined shingles (some 100 MB) go to every executor; more are shuffled.
BROADCAST_ROWS = 2_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def _fold(text: Column | str) -> Column:
    """Small letters. A sigma's form depends on what follows it, so both forms become one."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _shingles(texts: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` words of the column ``folded``: adds offset and token."""
    last = F.size("folded") - size
    words = (F.get("folded", F.col("offset") + k) for k in range(size))
    return (texts.where(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("offset"))
            .select("*", F.xxhash64(F.lit(size), *words).alias("token")))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows: words, the items that have them, length and shingle size."""
    words = items.select("item", _words(F.translate("text", UPPER, LOWER)).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    cut = F.explode(F.transform(starts, lambda s: F.slice("all", s, window)))
    return (words.select("item", cut.alias("words")).groupBy("words").agg(F.collect_set("item").alias("items"))
            .select("words", "items", F.size("words").alias("length"),
                    F.least(F.size("words"), F.lit(SHINGLE)).alias("shingle")))


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find all words of documents that lie in an occurrence of a window of an item.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` and ``items`` (the items
    with an occurring window, as sorted strings). Other input columns are not returned, so
    none can clash. Words are runs of digits, letters and all characters beyond ASCII, with
    A-Z in lower case. Null, empty and wordless texts or items match nothing; repeated items
    all count; rows with the same id are judged each on its own text; a null id keeps its
    row; an empty table of documents gives an empty one, an empty benchmark hits nothing.
    """
    # The hash tells rows with the same id apart, so that texts need not be moved to their finds.
    texts = (docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
             .select("id", F.xxhash64("text").alias("hash"), "text"))
    exact = _words(F.translate("text", UPPER, LOWER))
    windows = _windows(items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).alias("text")),
                       window)
    sizes = sorted(r[0] for r in windows.select("shingle").distinct().collect()) or [SHINGLE]  # 1 to SHINGLE
    # Candidates may be too many, so case is folded beyond A-Z here and compared exactly below.
    folded = windows.withColumn("folded", F.transform("words", _fold))
    tokens = _stack([_shingles(folded.where(F.col("shingle") == n), n) for n in sizes]).drop("folded")
    known = tokens.select("token").distinct()
    small = known.count() <= BROADCAST_ROWS
    fit = F.broadcast if small else (lambda df: df)

    words = (texts.select("id", "hash", exact.alias("exact"), _words(_fold("text")).alias("folded"))
             .withColumn("total", F.size("folded")))
    bare = words.drop("exact")
    spots = _stack([_shingles(bare, n).select("token") for n in sizes])
    counts = spots.join(fit(known), "token").groupBy("token").count()
    rarest = Window.partitionBy("words").orderBy("count", "token", "offset")
    complete = Window.partitionBy("words")
    # A window with a shingle that no document has cannot occur.
    prefix = (tokens.join(counts, "token", "left")
              .withColumn("rank", F.row_number().over(rarest))
              .withColumn("missing", F.count_if(F.col("count").isNull()).over(complete))
              .where("rank = 1 and missing = 0").select("token", "offset", "length", "words", "items"))
    prefix = materialize(prefix, "rare-shingles")

    def candidates(texts: DataFrame, size: int) -> DataFrame:
        begin = F.col("at") - F.col("offset")
        return (_shingles(texts, size).withColumnRenamed("offset", "at").drop("folded").join(fit(prefix), "token")
                .where((begin >= 0) & (begin + F.col("length") <= F.col("total"))).withColumn("begin", begin))

    # Conditions may be checked in any order, and a slice can't begin before the text.
    same = F.slice("exact", F.greatest("begin", F.lit(0)) + 1, F.col("length")) == F.col("words")
    if small:  # each text is at hand where its candidates are found
        hits = _stack([candidates(words, n).where(same).select("id", "hash", "begin", "length", "items")
                       for n in sizes])
    else:
        near = _stack([candidates(bare, n) for n in sizes]).select("id", "hash", "begin", "length", "words", "items")
        hits = (near.distinct().alias("n")
                .join(words.select("id", "hash", "exact").alias("t"), F.expr("n.id <=> t.id and n.hash = t.hash"))
                .where(same).select("n.id", "n.hash", "begin", "length", "items"))
    found = hits.groupBy("id", "hash").agg(F.collect_set(F.struct("begin", "length", "items")).alias("hits"))
    covered = F.flatten(F.transform("hits", lambda f: F.sequence(f["begin"], f["begin"] + f["length"] - 1)))
    return (texts.select("id", "hash", F.size(exact).cast("long").alias("n_words")).alias("t")
            .join(found.alias("f"), F.expr("t.id <=> f.id and t.hash = f.hash"), "left")
            .select(F.col("t.id").alias(id_column), "n_words",
                    F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort(F.array_distinct(F.flatten("hits.items"))),
                               F.array().cast("array<string>")).alias("items")))


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Per document: words inside passages of ten words that a benchmark item has too."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
