"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it stored, so a failed run loses at most
one stage, and no plan spans two of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.llm.mixing import mix_copies
from cellcensus.llm.near_duplicates import near_duplicates
from cellcensus.llm.packing import pack_documents
from cellcensus.llm.quality import judge_quality
from cellcensus.llm.ranking import words_in
from cellcensus.llm.secrets import redact_secrets
from cellcensus.sources.tables import read_table
from cellcensus.sources.workspace import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    # Verdicts are stored first: a filter on a computed one would repeat all of its expressions.
    judged = f"{new_run_dir(spark, 'quality')}/judged"
    judge_quality(docs).write.parquet(judged)
    return spark.read.parquet(judged).where("quality.kept").select(*docs.columns)


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``, which tells rows apart even where their ids are null or repeated."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    keyed = _with_key(docs)
    found = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias("_key"))
    return keyed.dropDuplicates(["_key"]).join(kept, "_key", "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target shares."""
    keyed = _with_key(docs)
    sized = keyed.select(F.col("_key").alias("doc_id"), "source", words_in(F.col("text")).alias("size"))
    copies = mix_copies(sized).groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_copies"))
    taken = keyed.join(copies, "_key").where(F.col("_copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
