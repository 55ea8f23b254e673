"""Find word pairs and triples that occur together far more often than their parts suggest.

Texts are cut into shards of a bounded number of words. Each shard gets an
FM-index over word ids: the places in its text, sorted by the words that follow,
and for each place the word before it. A phrase is an interval of sorted places.
Its intervals are extended by the words that follow and by those before, in turn,
which lists all phrases up to a given length with their counts. Counts are summed
across shards before any is judged, which makes them exact.

A phrase's score compares its count with those of its parts, at the cut where
they explain it best. Phrases that mostly occur inside a longer one are dropped.

Letters A-Z are lower-cased. Phrases don't run across punctuation or lines, and
languages are kept apart; a null language is ``und``. Null and empty texts hold
no words. Repeated rows count repeatedly, and an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcensus.sources.tables import read_table
from cellcensus.sources.workspace import cut_lineage

LONGEST = 3
LEAST_COUNT = 10
#: A phrase is dropped if a longer one holds at least this share of its occurrences.
INSIDE_PERCENT = 50
TOP = 2000
#: Words of a shard; a task holds one shard at a time.
SHARD_WORDS = 1 << 20
UNKNOWN = "und"

#: Ends a piece of text. It can't be a word, since words hold no full stop.
_END = b"."
_LOWER_AND_CUT = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _END * 10)


def words_and_ends(text: str) -> list[bytes]:
    """The words of ``text`` in order, with ``_END`` behind each piece."""
    data = text.encode("utf-8", "surrogatepass").translate(_LOWER_AND_CUT)
    return (data + _END).replace(_END, b" . ").split()


class ShardIndex:
    """An FM-index of word ids for phrases of up to ``depth`` words; id 0 ends each piece, the last one included."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids = np.concatenate((ids, np.zeros(depth, dtype=ids.dtype)))
        places = np.arange(len(ids))
        # Stable sorts by the last of the words first leave places sorted by all of them.
        for ahead in reversed(range(depth)):
            places = places[np.argsort(self.ids[places + ahead], kind="stable")]
        self.places = places
        before = np.where(places > 0, self.ids[places - 1], 0)
        # Among places that follow the same word, order is that of the places one word earlier.
        self.following = np.argsort(before, kind="stable")
        self.before = before[self.following]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The intervals (starts and ends) of all single words."""
        return self._intervals(self.ids[self.places], np.zeros(len(self.places), dtype=np.int64))

    def extended_left(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all phrases that put one word before those given."""
        return self._intervals(self.before, self._owners(starts, ends)[self.following])

    def extended_right(self, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all phrases that put one word behind those given, which have ``length`` words."""
        return self._intervals(self.ids[self.places + length], self._owners(starts, ends))

    def phrases(self, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word ids (a row each) and counts of all phrases of one word, then of two, up to ``depth``."""
        starts, ends = self.words()
        for length in range(1, depth + 1):
            yield self.ids[self.places[starts][:, None] + np.arange(length)], ends - starts
            if length % 2:
                starts, ends = self.extended_right(starts, ends, length)
            else:
                starts, ends = self.extended_left(starts, ends)

    def _owners(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each sorted place the interval that holds it, or -1."""
        owners, sizes = np.full(len(self.places), -1), ends - starts
        inside = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
        owners[inside] = np.repeat(np.arange(len(starts)), sizes)
        return owners

    @staticmethod
    def _intervals(words: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of one word and one owner, without those that lack either."""
        edges = np.flatnonzero((np.diff(words, prepend=-1) != 0) | (np.diff(owners, prepend=-2) != 0))
        ends = np.append(edges[1:], len(words))
        kept = (words[edges] != 0) & (owners[edges] >= 0)
        return edges[kept], ends[kept]


def shard_counts(words: list[bytes], depth: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases and their counts, for each length up to ``depth``; first the empty phrase with the number of words."""
    # The first entry gets id 0.
    coded = pa.array([_END, *words], pa.binary()).dictionary_encode()
    ids = coded.indices.to_numpy()[1:]
    yield pa.array([b""]), np.array([np.count_nonzero(ids)])
    for found, counts in ShardIndex(ids, depth).phrases(depth):
        yield pc.binary_join_element_wise(*[coded.dictionary.take(pa.array(column)) for column in found.T], b" "), counts


def count_phrases(docs: DataFrame, depth: int = LONGEST, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``key, n``: how often each phrase of up to ``depth`` words occurs in ``docs(text, lang)``.

    The key is the phrase, a tab and the language: one column, since most of what is shuffled are rare phrases. The
    empty phrase counts a language's words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held = 0

        def emptied() -> Iterator[pa.RecordBatch]:
            for lang, words in waiting.items():
                while words:
                    # Only a piece that is longer than a shard makes a longer one.
                    end = len(words) if len(words) <= shard_words else words.index(_END, shard_words - 1) + 1
                    for phrases, counts in shard_counts(words[:end], depth):
                        keys = pc.binary_join_element_wise(phrases, lang.encode(), b"\t").view(pa.string())
                        yield pa.RecordBatch.from_arrays([keys, pa.array(counts, pa.int64())], ["key", "n"])
                    del words[:end]
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words = words_and_ends(text)
                waiting.setdefault(lang, []).extend(words)
                held += len(words)
                if held >= shard_words:
                    yield from emptied()
                    held = 0
        yield from emptied()

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where(F.length("text") > 0)
    return texts.mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))


def with_phrase(counts: DataFrame) -> DataFrame:
    """``lang, length, phrase, n`` from counts by key; the empty phrase has length 0."""
    key = F.split("key", "\t", 2)
    length = F.when(key[0] == "", 0).otherwise(F.size(F.split(key[0], " ")))
    return counts.select(key[1].alias("lang"), length.alias("length"), key[0].alias("phrase"), "n")


def _part(first: Column, count: Column) -> Column:
    """``count`` words of the phrase from the word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def millionths(a: str, left: str, right: str) -> Column:
    """``a * a / (left * right)`` in whole millionths, rounded down; exact for counts below a thousand trillions."""
    return F.expr(f"(1000000 * cast({a} as decimal(15, 0)) * cast({a} as decimal(15, 0)))"
                  f" div (cast({left} as decimal(19, 0)) * cast({right} as decimal(19, 0)))")


def mine_collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts, ``n`` all words; ``score`` is a*a / (l*r) in millionths.
    """
    # A part is at least as frequent as the phrase, so rarer phrases can't matter.
    counts = count_phrases(docs, longest).where((F.col("n") >= least) | F.col("key").startswith("\t"))
    counts = cut_lineage(with_phrase(counts))
    phrases = counts.where("length > 1").withColumnRenamed("n", "a")
    left = counts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    cuts = phrases.withColumn("_cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    parts = cuts.withColumns({"_left": _part(F.lit(1), F.col("_cut")), "_right": _part(F.col("_cut") + 1, F.col("length"))})
    scored = (
        parts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumn("score", millionths("a", "l", "r"))
        .groupBy("lang", "phrase").agg(F.min("a").alias("a"), F.min(F.struct("score", "_cut", "l", "r")).alias("_best"))
        .select("lang", "phrase", "a", "_best.l", "_best.r", "_best.score")
    )

    size = F.explode(F.sequence(F.lit(2), F.col("length") - 1))
    inner = phrases.where("length > 2").withColumn("_size", size).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("_size") + 1))
    )
    around = inner.select("lang", _part(F.col("_first"), F.col("_size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("_around")
    )
    alone = F.col("_around").isNull() | (100 * F.col("_around") < INSIDE_PERCENT * F.col("a"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.join(around, ["lang", "phrase"], "left").where(alone).withColumn("rank", rank).where(F.col("rank") <= top)
    words = counts.where("length = 0").select("lang", "n")
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest word pairs and triples of each language among all stored documents."""
    return mine_collocations(read_table(spark, root, "documents"))
