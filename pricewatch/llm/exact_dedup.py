"""Exact deduplication in which only possibly repeated rows are shuffled.

The first pass counts hashes of all texts in the slots of a Bloom filter and keeps, as
bitmaps, the slots that were hit more than once. The second pass sends a row to the
shuffle only if every one of its slots is set; all other rows pass straight through,
because no other text can equal theirs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.groups import with_group
from pricewatch.session import materialize, read_table

#: The filter never outgrows this many bits (16 MB), whatever the input: beyond a few
#: hundred million rows it only lets more rows through to the shuffle.
FILTER_BITS = 1 << 27
PROBES = 2
_BITMAP_BITS = 32768  # of one bitmap made by bitmap_construct_agg


def _slots(text: str) -> list[Column]:
    h = F.xxhash64(text)
    return [F.pmod(h if k == 0 else F.xxhash64(h, F.lit(k)), F.lit(FILTER_BITS)) for k in range(PROBES)]


def _is_set(bitmap: str, slot: str) -> Column:
    byte = F.conv(F.hex(F.expr(f"substring({bitmap}, cast({slot} % {_BITMAP_BITS} div 8 as int) + 1, 1)")), 16, 10)
    return F.coalesce(F.getbit(byte.cast("long"), (F.col(slot) % 8).cast("int")) == 1, F.lit(False))


def possibly_repeated(docs: DataFrame, text: str) -> DataFrame:
    """Add ``repeats``: false where no other row has the same text."""
    hit = (docs.select(F.explode(F.array(*_slots(text))).alias("slot"))
           .groupBy("slot").count().where("count > 1"))
    # At most FILTER_BITS / _BITMAP_BITS rows of 4 kB each: a proven bound for the broadcast.
    bitmaps = (hit.groupBy((F.col("slot") / _BITMAP_BITS).cast("long").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP_BITS).alias("bits")))
    out = docs.select("*", *(s.alias(f"_slot{k}") for k, s in enumerate(_slots(text))))
    for k in range(PROBES):
        side = F.broadcast(bitmaps.select(F.col("bucket").alias(f"_bucket{k}"), F.col("bits").alias(f"_bits{k}")))
        out = out.join(side, (F.col(f"_slot{k}") / _BITMAP_BITS).cast("long") == F.col(f"_bucket{k}"), "left")
    repeats = reduce(Column.__and__, [_is_set(f"_bits{k}", f"_slot{k}") for k in range(PROBES)])
    return out.select(*docs.columns, repeats.alias("repeats"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents with identical texts and keep the one with the largest id.

    Returns one row per input row, dropped ones too: the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Other input columns are not returned, so none can clash.
    A null text equals an empty one; rows that repeat both id and text are one document and
    share its ``kept``; a null id is the smallest; an empty table gives an empty one.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    marked = possibly_repeated(texts, "text")
    digest = F.sha2(F.col("text").cast("binary"), 256)
    single = marked.where("not repeats").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), digest.alias("text_sha256"))
    repeated = materialize(marked.where("repeats").select("id", digest.alias("text_sha256")), "repeated-texts")
    groups = materialize(repeated.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")),
                         "text-groups")
    grouped = with_group(repeated, groups, "text_sha256", "group_size").select("id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(grouped).select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"), "text_sha256")


def exact_duplicate_documents(spark, folder: str) -> DataFrame:
    """Per document: the document kept of its group of equal texts, and the group's size."""
    return exact_duplicates(read_table(spark, folder, "documents"))
