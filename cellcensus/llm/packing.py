"""Pack tokenised documents into training sequences of a fixed length with little padding.

Each document is tokenised, ended with an end token, and cut into pieces of at
most one sequence. Choosing which pieces share a sequence is a cutting-stock
problem: only the histogram of piece lengths matters, so it is solved once for
the whole corpus, whatever its size. A linear program picks how often to use
each pattern of lengths; new patterns come from a knapsack whose prices are the
program's duals, until no pattern would save anything. Patterns are then used
a whole number of times, left-over lengths are filled in greedily, and the
pieces of each length are ranked and dealt into the patterns' places.

Lengths are rounded up to a small grid for the program, so that its size does
not depend on the corpus; the unused part of that grid is the padding that stays.

A null text is an empty one: its document is just the end token. Repeated rows
are packed each on their own. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcensus.llm.ranking import with_rank
from cellcensus.sources.tables import read_table
from cellcensus.sources.workspace import cut_lineage

SEQUENCE = 2048
GRID = 8
END_TOKEN = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Stands for one token wherever a text holds it; its id follows those of the vocabulary.
SPECIAL = "<|endoftext|>"
#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The program stops when its patterns use at most this share more sequences than any could.
GAP = 1e-3


class _UnsafeSplit(Exception):
    """The text has white space beyond single spaces between words, so words can't be encoded one by one."""


class TokenCache(dict):
    """Token ids, as little-endian bytes, of words that follow a single space.

    The tokenizer never merges across the start of such a space, so the ids of
    a text are those of its words in a row. Frequent words are encoded once.
    """

    def __init__(self, vocabulary: str, most: int = 200_000):
        import tiktoken

        super().__init__()
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.most = most

    def plain(self, text: str) -> bytes:
        # Looking for special tokens costs time, and hardly any text has one.
        ids = self.encoding.encode(text, allowed_special="all") if SPECIAL in text else self.encoding.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _UnsafeSplit
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = self.plain(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                raise _UnsafeSplit
            return b"".join([self.plain(first), *map(self.__getitem__, rest)])
        except _UnsafeSplit:
            return self.plain(text)


@functools.cache
def _cache(vocabulary: str) -> TokenCache:
    return TokenCache(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end_token: int = END_TOKEN) -> DataFrame:
    """Pieces of at most ``sequence`` tokens: ``doc_id, start, length, ids_crc32, doc_tokens``."""
    end = np.array([end_token], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _cache(vocabulary).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode(text or "") + end
                for at in range(0, len(ids), 4 * sequence):
                    piece = ids[at : at + 4 * sequence]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def best_pattern(prices: np.ndarray) -> tuple[float, Counter]:
    """The most valuable set of sizes ``1..n`` (``prices[i]`` pays for size ``i + 1``) that fits into ``n``."""
    n = len(prices)
    value, choice = np.zeros(n + 1), np.zeros(n + 1, dtype=int)
    for room in range(1, n + 1):
        options = prices[:room] + value[room - 1 :: -1]
        pick = int(options.argmax())
        value[room], choice[room] = options[pick], pick + 1
    sizes, room = Counter(), n
    while room > 0:
        if prices[choice[room] - 1] > 0:
            sizes[int(choice[room])] += 1
        room -= choice[room]
    return float(value[n]), sizes


def cutting_patterns(demand: dict[int, int], units: int, gap: float = GAP) -> list[tuple[int, dict[int, int]]]:
    """``(times, {size: pieces})`` patterns that hold ``demand`` pieces of each size up to ``units``.

    Column generation on the linear program, then rounding down; the pieces that
    rounding leaves over are packed largest first. Work and memory depend on
    ``units`` alone, not on the number of pieces.
    """
    wanted = np.array([float(demand.get(size, 0)) for size in range(1, units + 1)])
    columns = [Counter({size: units // size}) for size in range(1, units + 1)]
    inverse = np.diag([size / units if units % size == 0 else 1 / (units // size) for size in range(1, units + 1)])
    times = inverse @ wanted
    while wanted.any():
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0))
        # times.sum() / value is a lower bound for any use of patterns.
        if value <= 1 + gap:
            break
        column = np.zeros(units)
        for size, pieces in pattern.items():
            column[size - 1] = pieces
        change = inverse @ column
        usable = np.where(change > 1e-9)[0]
        out = usable[np.lexsort((-change[usable], times[usable] / change[usable]))[0]]
        step = times[out] / change[out]
        times -= step * change
        times[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        np.maximum(times, 0, out=times)
        columns[out] = pattern
    left = Counter({size: n for size, n in demand.items() if n})
    used = []
    for n, pattern in zip(np.floor(times + 1e-6).astype(int), columns):
        if n:
            used.append((int(n), dict(pattern)))
            for size, pieces in pattern.items():
                left[size] -= int(n) * pieces
    left = +left
    while left:
        room, pattern = units, Counter()
        for size in sorted(left, reverse=True):
            pieces = min(left[size], room // size)
            if pieces:
                pattern[size] = pieces
                room -= pieces * size
        n = min(left[size] // pieces for size, pieces in pattern.items())
        used.append((n, dict(pattern)))
        left = +(left - Counter({size: n * pieces for size, pieces in pattern.items()}))
    return used


def pack(pieces: DataFrame, sequence: int = SEQUENCE, grid: int = GRID) -> DataFrame:
    """``pieces(doc_id, start, length, ...)`` with ``sequence_id`` and ``offset``, gapless from 0 in each sequence."""
    spark = pieces.sparkSession
    units = -(-sequence // grid)
    sized = pieces.withColumn("_size", F.ceil(F.col("length") / grid).cast("int"))
    # At most one row for each size on the grid.
    demand = {r["_size"]: r["n"] for r in sized.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, filled, first = [], Counter(), 0
    for times, pattern in cutting_patterns(demand, units):
        for size, count in pattern.items():
            places.append((size, filled[size], filled[size] + times * count, count, first))
            filled[size] += times * count
        first += times
    # One row for each size in each pattern: bounded by the grid, whatever the corpus.
    places = spark.createDataFrame(places, "_size int, _from long, _to long, _count long, _first long")
    ranked = with_rank(sized, ["_size"], ["doc_id", "start"], "_rank")
    fits = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    dealt = ranked.join(F.broadcast(places), "_size").where(fits).withColumn(
        "sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_count")).cast("long")
    )
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")).select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")], "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs(doc_id, text)``; the vocabulary defaults to the one in the folder ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(cut_lineage(token_pieces(docs, vocabulary)))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences from every stored document."""
    return pack_documents(read_table(spark, root, "documents"))
