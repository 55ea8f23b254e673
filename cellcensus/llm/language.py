"""Tell a text's language by the rank order of its most frequent letter sequences.

A profile lists a language's most frequent sequences of one to three letters,
most frequent first; word boundaries count as letters. A document gets a
profile of its own, and each language's out-of-place distance sums how far the
document's sequences stand from their rank in the language's profile, with the
profile's length for those that it lacks. The nearest language wins.

Profiles are learned from all labelled documents given: tasks count the
sequences of their rows and only those counts are shuffled. They hold a fixed
number of ranks per language, so they are small enough to go to every task.

Texts that are null or without letters get ``und`` and a score of 0, as does
every text where nothing was learned. Equally near languages are decided by
name. Labels that are null teach nothing; repeated rows count repeatedly.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcensus.sources.tables import read_table

PROFILE_RANKS = 400
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return points * np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))


def sequences(text: str) -> np.ndarray:
    """A number for each sequence of one to three letters in ``text``, in any order.

    Letters are lower-cased; a run of anything else is one boundary. Sequences
    of only a boundary are left out. Empty if the text has no letter.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.concatenate(([0], _letters()[points], [0])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    if len(codes) < 3:
        return np.empty(0, dtype=np.uint32)
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ np.uint32(0x9E3779B9)) * np.uint32(2246822519) + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(3266489917) + codes[2:]
    return np.concatenate((one[codes != 0], two, three))


def counted(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers and how often each occurs."""
    return np.unique(numbers, return_counts=True)


def most_frequent(numbers: np.ndarray, ranks: int) -> np.ndarray:
    """The distinct numbers by falling frequency, equally frequent ones by value, ``ranks`` at most."""
    values, counts = counted(numbers)
    if len(values) > ranks:
        least = np.partition(counts, len(counts) - ranks)[len(counts) - ranks]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.lexsort((values, -counts))][:ranks]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", ranks: int = PROFILE_RANKS) -> DataFrame:
    """``lang, sequence, rank`` from all rows of ``docs`` that have a label and a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for label, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found.setdefault(label, []).append(sequences(value))
            for label, parts in found.items():
                values, counts = counted(np.concatenate(parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(values)), pa.array(values.astype(np.int64)), pa.array(counts.astype(np.int64))],
                    ["lang", "sequence", "n"],
                )

    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInArrow(count, "lang string, sequence long, n long")
    totals = counts.groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence"))
    return totals.select("lang", "sequence", rank.alias("rank")).where(F.col("rank") <= ranks)


def nearest_language(numbers: np.ndarray, profiles: list[tuple[str, np.ndarray, np.ndarray]],
                     ranks: int) -> tuple[str, float]:
    """The language with the least out-of-place distance, and 1 less that distance's share of the largest possible."""
    own = most_frequent(numbers, ranks)
    if not len(own) or not profiles:
        return UNKNOWN, 0.0
    places = np.arange(len(own))
    distances = []
    for lang, known, rank in profiles:
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        off = np.where(known[at] == own, np.abs(rank[at] - places), ranks)
        distances.append((int(np.minimum(off, ranks).sum()), lang))
    distance, lang = min(distances)
    return lang, 1 - distance / (ranks * len(own))


def predict_language(docs: DataFrame, profiles: DataFrame, text: str = "text", ranks: int = PROFILE_RANKS) -> DataFrame:
    """``docs`` with a struct column ``language`` of ``lang_pred`` and ``score`` (0 to 1), read from the text alone."""
    # At most `ranks` rows for each language.
    table = profiles.toPandas().sort_values(["lang", "sequence"])
    known = [
        (lang, part["sequence"].to_numpy(np.uint32), part["rank"].to_numpy() - 1) for lang, part in table.groupby("lang")
    ]

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [nearest_language(sequences(t or ""), known, ranks) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.withColumn("language", predict(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by a checksum of the id, that nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every stored document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*"
    )
