"""Score how likely a text is toxic, with a factorization machine over hashed terms.

Terms are words and the first letters of longer words, which catch endings and
compounds. A linear model adds up the weights of a text's terms. The machine also
gives each term a short vector, and the product of two vectors is the weight of
their terms occurring together. So an insult that is harmless in one company can
count in another.

The model is fitted on a bounded sample: ``SAMPLE`` labelled texts, picked by a
hash of their ids. Of their terms only the ``TERMS`` that tell most about the
label are kept, so a long text doesn't drown a few telling words. Scoring reads
every text in full.

Texts that are null or without words have no terms and get the model's base rate.
Labels that are null, and those of missing or null ids, teach nothing. Without
both toxic and clean texts every score is the share of toxic ones, or 0. Repeated
rows are scored each; repeated ids with a label are learned from repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.llm.hashing import span_hashes
from cellcensus.sources.tables import read_table
from cellcensus.sources.workspace import cut_lineage

SAMPLE = 40_000
TERMS = 512
#: Terms are told apart by this many bits of their hash.
BITS = 20
#: Lengths in bytes of the word beginnings that are terms, too.
BEGINNINGS = (4, 5, 6)
#: Texts of the sample that a term must occur in.
LEAST_TEXTS = 3
FACTORS = 8
EPOCHS, BATCH, RATE = 40, 256, 0.02

_WORD = np.zeros(256, dtype=bool)
_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


def text_terms(text: str | None) -> np.ndarray:
    """The hashed terms of ``text``, with repeats and in any order."""
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    inside = np.concatenate(([False], _WORD[np.frombuffer(data, dtype=np.uint8)], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    longer = [starts[ends - starts > size] for size in BEGINNINGS]
    begun = [part + size for part, size in zip(longer, BEGINNINGS)]
    hashes = span_hashes(data, np.concatenate([starts, *longer]), np.concatenate([ends, *begun]))
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class FactorizationMachine:
    """``slots`` maps a hashed term to its row in ``weights`` and ``factors``, or to -1."""

    slots: np.ndarray
    base: float
    weights: np.ndarray
    factors: np.ndarray

    def present(self, text: str | None) -> np.ndarray:
        """The rows of the known terms in ``text``, each once."""
        found = self.slots[text_terms(text)]
        return np.unique(found[found >= 0])

    def score(self, text: str | None) -> float:
        rows = self.present(text)
        factors = self.factors[rows]
        together = (factors.sum(0) ** 2 - (factors**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.base + self.weights[rows].sum() + together, -50, 50))))


def sampled_texts(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """``text, toxic`` of up to ``size`` labelled documents, the same ones each time."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic")


def telling_terms(sample: DataFrame, toxic: int, clean: int, count: int = TERMS) -> np.ndarray:
    """The hashed terms whose occurrence depends most on the label (by a likelihood-ratio test)."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((2, 1 << BITS), dtype=np.int64)
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                texts[int(label > 0), np.unique(text_terms(text))] += 1
        seen = np.flatnonzero(texts.sum(0))
        yield pa.RecordBatch.from_pydict({"term": seen, "toxic": texts[1, seen], "clean": texts[0, seen]})

    found = sample.select("text", "toxic").mapInArrow(tally, "term long, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    both, total = F.col("toxic") + F.col("clean"), toxic + clean

    def surprise(texts: Column, having: Column, labelled: int) -> Column:
        return F.when(texts > 0, texts * F.ln(texts * total / (having * labelled))).otherwise(0.0)

    strength = (
        surprise(F.col("toxic"), both, toxic) + surprise(F.col("clean"), both, clean)
        + surprise(toxic - F.col("toxic"), total - both, toxic) + surprise(clean - F.col("clean"), total - both, clean)
    )
    best = found.where(both >= LEAST_TEXTS).orderBy(F.desc(strength), "term").limit(count)
    return np.sort(best.toPandas()["term"].to_numpy(np.int64))


def train(present: np.ndarray, toxic: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Base, weights and factors that fit ``toxic`` (0 or 1) from rows of packed bits, one bit for each term."""
    random = np.random.default_rng(11)
    terms = present.shape[1] * 8
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    # The weights, then the factors; the base is last.
    values = np.zeros((terms + 1, 1 + FACTORS))
    values[:terms, 1:] = random.normal(0, 0.05, (terms, FACTORS))
    values[terms, 0] = np.log(share / (1 - share))
    mean, square, step = np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(EPOCHS):
        order = random.permutation(len(toxic))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            x = np.unpackbits(present[rows], axis=1).astype(float)
            factors = values[:terms, 1:]
            sums = x @ factors
            score = values[terms, 0] + x @ values[:terms, 0] + (sums**2 - x @ factors**2).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - toxic[rows]) / len(rows)
            slope = np.zeros_like(values)
            slope[:terms, 0] = error @ x
            slope[:terms, 1:] = x.T @ (error[:, None] * sums) - (error @ x)[:, None] * factors
            # Weights are expected to be around one, whatever the number of texts.
            slope[:terms] += values[:terms] / len(toxic)
            slope[terms, 0] = error.sum()
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(values[terms, 0]), values[:terms, 0].copy(), values[:terms, 1:].copy()


def fit_toxicity(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Callable[[str | None], float]:
    """A function from a text to its score (0 to 1), learned from ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``."""
    sample = cut_lineage(sampled_texts(docs, labels, size))
    toxic, total = sample.agg(F.count_if(F.col("toxic") > 0), F.count("toxic")).head()
    if toxic in (0, total):
        return lambda text: float(toxic > 0)
    terms = telling_terms(sample, toxic, total - toxic)
    slots = np.full(1 << BITS, -1, dtype=np.int32)
    slots[terms] = np.arange(len(terms))
    width = -(-max(len(terms), 1) // 8) * 8
    lookup = FactorizationMachine(slots, 0.0, np.zeros(width), np.zeros((width, FACTORS)))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        rows = np.zeros((len(texts), width), dtype=bool)
        for row, text in zip(rows, texts):
            row[lookup.present(text)] = True
        return pd.Series([bits.tobytes() for bits in np.packbits(rows, axis=1)])

    # At most `size` rows of TERMS bits each.
    rows = sample.select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"), packed("text").alias("bits")).toPandas()
    rows = rows.sort_values(["doc_id", "bits"])
    bits = np.frombuffer(b"".join(rows["bits"]), dtype=np.uint8).reshape(len(rows), -1)
    return FactorizationMachine(slots, *train(bits, rows["toxic"].to_numpy(float))).score


def score_toxicity(docs: DataFrame, score: Callable[[str | None], float], text: str = "text") -> Column:
    """A column with the score of each text."""
    return F.pandas_udf(lambda texts: texts.map(score).astype(float), "double")(docs[text])


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by a checksum of the id, that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every stored document is, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    score = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_toxicity(docs, score).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
