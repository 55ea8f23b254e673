"""Remove passages that an earlier document already holds.

A passage is a window of 13 consecutive words. Every word covered by a window
that also starts in a document with a smaller id is removed; windows are judged
on the texts as given. Documents keep at least the first copy of everything.

Comparing all windows would shuffle one row for each word. Instead each window
names an anchor: of the runs of six words inside it, the one with the least
hash. Equal windows have equal anchors, and neighbouring windows mostly share
theirs. Neighbours with one anchor form a stretch, and only stretches are
shuffled, about one for every four or five words. A stretch that an earlier
document holds as a whole is repeated. Single windows are compared only where
different stretches have the same anchor, which is mostly where copied passages
begin and end, and only in the first document that holds such a stretch.

A null text has no words. Rows that repeat an id count as one document and
remove nothing from each other. Nothing precedes a document with a null id, and
it precedes none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcensus.llm.hashing import mix, run_hashes, span_hashes, word_spans
from cellcensus.sources.tables import read_table
from cellcensus.sources.workspace import stored

WINDOW = 13
ANCHOR = 6
#: Texts are hashed together up to about this many bytes, which saves time on short ones.
TOGETHER = 1 << 18


class Stretches(NamedTuple):
    """Neighbouring windows with the same anchor, in the order of the texts."""

    #: Per stretch: the number of its text, its anchor, a hash of all its windows, and how many these are.
    text: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    count: np.ndarray
    #: The hash of each window.
    windows: np.ndarray


def stretches(texts: list[bytes]) -> Stretches:
    """The stretches of some UTF-8 texts; no window spans two texts."""
    data = b"\n".join(texts)
    starts, ends = word_spans(data)
    words = span_hashes(data, starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    windows, runs = run_hashes(words, WINDOW), run_hashes(words, ANCHOR)
    anchors = runs[:len(windows)].copy()
    for i in range(1, WINDOW - ANCHOR + 1):
        np.minimum(anchors, runs[i:i + len(windows)], out=anchors)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds, prepend=0))[:len(windows)]
    inside = np.flatnonzero(np.arange(WINDOW, len(windows) + WINDOW) <= bounds[text])
    windows, anchors, text = windows[inside], anchors[inside], text[inside]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    content = mix(np.add.reduceat(windows, first)) if len(first) else windows
    return Stretches(text[first], anchors[first], content, np.diff(first, append=len(inside)), windows)


def _unsigned(values: np.ndarray) -> np.ndarray:
    return np.asarray(values, dtype=np.int64).view(np.uint64)


def _all_stretches(texts: DataFrame) -> DataFrame:
    """``doc_id, anchor, content`` of each stretch of each text."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for begin, end in zip(cuts, cuts[1:]):
                found = stretches([text or b"" for text in batch["text"][begin:end].to_pylist()])
                ids = batch["doc_id"].take(pa.array(found.text + begin))
                hashes = [pa.array(column.view(np.int64)) for column in (found.anchor, found.content)]
                yield pa.RecordBatch.from_arrays([ids, *hashes], ["doc_id", "anchor", "content"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(emit, f"doc_id {kind}, anchor long, content long")


def _compared_stretches(texts: DataFrame) -> DataFrame:
    """``doc_id, content, repeated``: stretches that an earlier document holds, and those whose windows need comparing."""
    same, alike = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    # Dealt by anchor once, which serves both windows.
    dealt = _all_stretches(texts.where(F.col("doc_id").isNotNull())).repartition("anchor")
    judged = dealt.withColumn("_first", F.min("doc_id").over(same)).select(
        "doc_id", "content", (F.col("doc_id") > F.col("_first")).alias("repeated"),
        (F.min("content").over(alike) < F.max("content").over(alike)).alias("_differ"),
        (F.min("doc_id").over(alike) < F.max("doc_id").over(alike)).alias("_shared"),
    )
    return judged.where(F.col("repeated") | (F.col("_differ") & F.col("_shared"))).select("doc_id", "content", "repeated")


def _windows_of(texts: DataFrame) -> DataFrame:
    """``doc_id, hash``: the windows of each text that lie in the stretches listed in ``wanted``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in np.flatnonzero(batch["wanted"].is_valid().to_numpy(zero_copy_only=False)):
                found = stretches([batch["text"][i].as_py() or b""])
                wanted = np.isin(found.content, _unsigned(batch["wanted"][i].values))
                hashes = np.unique(found.windows[np.repeat(wanted, found.count)]).view(np.int64)
                ids = pa.repeat(batch["doc_id"][i], len(hashes))
                yield pa.RecordBatch.from_arrays([ids, pa.array(hashes)], ["doc_id", "hash"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(emit, f"doc_id {kind}, hash long")


def repeated_hashes(texts: DataFrame) -> DataFrame:
    """``doc_id, repeated``: per document, the hashes of stretches and of windows that a document with a smaller id holds."""
    compared = stored(_compared_stretches(texts))
    wanted = compared.where(~F.col("repeated")).groupBy("doc_id").agg(F.collect_set("content").alias("wanted"))
    # A left join, like the one that removes the words: Spark then shuffles the texts once for both.
    windows = _windows_of(texts.join(wanted, "doc_id", "left"))
    first = F.min("doc_id").over(Window.partitionBy("hash"))
    again = windows.withColumn("_first", first).where(F.col("doc_id") > F.col("_first")).select("doc_id", "hash")
    whole = compared.where("repeated").select("doc_id", F.col("content").alias("hash"))
    return whole.union(again).groupBy("doc_id").agg(F.collect_set("hash").alias("repeated"))


def kept_words(text: bytes | None, repeated: np.ndarray | None) -> tuple[int, list[bytes]]:
    """The number of words in ``text``, and those outside all ``repeated`` stretches and windows."""
    words = (text or b"").split()
    if repeated is None or not len(repeated):
        return len(words), words
    found, repeated = stretches([text or b""]), _unsigned(repeated)
    gone = np.repeat(np.isin(found.content, repeated), found.count) | np.isin(found.windows, repeated)
    hits = np.flatnonzero(gone)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    steps[hits] += 1
    steps[hits + WINDOW] -= 1
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs(doc_id, text)``; kept words are joined by one space."""
    @F.pandas_udf("n_words long, n_removed long, text binary")
    def remove(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, hashes in zip(texts, repeated):
            total, kept = kept_words(text, hashes)
            rows.append((total, total - len(kept), b" ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    joined = texts.join(repeated_hashes(texts), "doc_id", "left")
    return joined.select("doc_id", remove("text", "repeated").alias("_kept")).select(
        "doc_id", "_kept.n_words", "_kept.n_removed", F.col("_kept.text").cast("string").alias("text")
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every stored document: word counts and the SHA-256 of the kept text."""
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
