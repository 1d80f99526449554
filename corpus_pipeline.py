"""Prepare a text corpus for training: from raw documents to token ids.

Every stage is a function of (spark, documents, tables folder). Its result is written as
Parquet and read again as the next stage's documents, so a failed run resumes from the last
finished stage and no stage recomputes another. All but the last return the columns of the
documents table. Ids may be null or repeated: every row is judged on its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.decontaminate import benchmark_overlap
from pricewatch.llm.mixing import cycled_weights, mix_sources
from pricewatch.llm.simhash import near_duplicates
from pricewatch.llm.token_output import default_tokenizer, tokenized
from pricewatch.llm.toxicity import fit_severity, graded_labels, score_severity
from pricewatch.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic by their expected severity."""
    model = fit_severity(docs, graded_labels(spark, sf_dir))
    return score_severity(docs, model).where("not toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each SimHash group: the one with the smallest id, null only without another."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = (near_duplicates(rows, id_column="_row").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first.alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def _with_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``, never null, which only rows with the same id and text share."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    rows = _with_key(docs)
    found = benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark"), id_column="_key")
    return rows.join(found.where("n_hit > 0").select("_key").distinct(), "_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    # Equal rows may enter the mix a different number of times, so they are paired off by number.
    rows = _with_key(docs).withColumn("_source", F.struct("source"))
    key = ["_key", "_source"]
    taken = (mix_sources(rows, cycled_weights(docs), id_column="_key").where("copies > 0")
             .select("_key", F.struct("source").alias("_source"), "copies"))
    number = lambda order: F.row_number().over(Window.partitionBy(*key).orderBy(order))
    return (rows.withColumn("_no", number("_key")).join(taken.withColumn("_no", number(F.desc("copies"))), [*key, "_no"])
            .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids; returns each document's place in them."""
    return tokenized(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
