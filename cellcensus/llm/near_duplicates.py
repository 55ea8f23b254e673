"""Find near-duplicate documents with b-bit MinHash.

A document is the set of its distinct runs of five words. Documents whose sets
are equal form one class, and only classes are compared. For each class, 128
hash functions give the set's minima. Four minima in a row make a band, and
classes that agree on a band are candidates: of two sets with a similarity of
0.75, all bands differ in about 5 of a million cases. Of each minimum only two
bits are kept, packed into four numbers; counting the equal ones, less those
equal by chance, estimates a pair's similarity and drops most candidates. The
rest is confirmed on the full sets.

No group is expanded into all its pairs. First each class meets only the most
central class that it shares a band with. Then only classes that share a band
but are still in different groups meet each other: one by one in small bands, and
in blocks in large ones, of which only links leave a task that still join groups.

Letters A-Z are lower-cased; shorter texts form one run of all their words. A
text that is null or without words has an empty set and no links. Ids should be
unique; rows that repeat a document get the same result each. Documents with a
null id are linked with their exact copies only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.llm.components import connected_components
from cellcensus.llm.hashing import run_hashes, word_hashes
from cellcensus.sources.tables import read_table
from cellcensus.sources.workspace import stored

RUN = 5
LEAST_PERCENT = 75
HASHES = 128
BAND = 4
BITS = 2
#: Pairs with a lower estimate are not confirmed; a true similarity of 0.75 is five standard errors above.
LEAST_ESTIMATE = 0.52
#: Members that are compared with one text by one task.
BLOCK = 1000
#: Classes of a band up to which they meet one by one, and the classes of a side when larger bands meet in blocks.
SMALL_BAND, SIDE = 32, 500

_FACTORS = np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, run: int = RUN) -> np.ndarray:
    """The sorted hashes of the distinct runs of words in ``text``."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    words = word_hashes(data)
    return np.unique(run_hashes(words, min(run, max(len(words), 1))))


def minima(members: np.ndarray) -> np.ndarray:
    """The least value of ``members`` under each hash function."""
    return np.array([(members * factor).min() for factor in _FACTORS], dtype=np.uint64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, class, bands, packed`` for every row of ``docs(doc_id, text)``; class is null for empty sets."""
    schema = "n_shingles long, class binary, bands array<long>, packed array<long>"
    places = (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                members = shingles(text)
                if not len(members):
                    rows.append((0, None, None, None))
                    continue
                least = minima(members)
                bands = run_hashes(least, BAND)[::BAND] + np.arange(HASHES // BAND, dtype=np.uint64)
                low = (least >> np.uint64(32)) & np.uint64(2**BITS - 1)
                packed = np.bitwise_or.reduce(low.reshape(-1, 64 // BITS) << places, axis=1)
                digest = hashlib.blake2b(members.tobytes(), digest_size=16).digest()
                rows.append((len(members), digest, bands.view(np.int64), packed.view(np.int64)))
            sizes, classes, bands, packed = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "class", "bands", "packed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, {schema}")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed minima, corrected for bits that are equal by chance."""
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar enough."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out, last, x = [], None, None
        for one, other in zip(left, right):
            if one != last:
                last, x = one, shingles(one)
            y = shingles(other)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= LEAST_PERCENT * (len(x) + len(y) - shared))
        return pd.Series(out, dtype=bool)

    ids = classes.select("class", "doc_id")
    # A text that many others are compared with is copied once for each block of them.
    pairs = stored(pairs.withColumn("_block", F.lit(0)))
    blocks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("_blocks"))
    texts = docs.select("doc_id", "text")
    left = blocks.join(ids.withColumnRenamed("class", "a"), "a").join(texts, "doc_id").select(
        "a", F.col("text").alias("_left"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block")
    )
    right = pairs.drop("_block").join(blocks, "a").join(ids.withColumnRenamed("class", "b"), "b").join(texts, "doc_id").select(
        "a", "b", F.col("text").alias("_right"), F.pmod(F.xxhash64("b"), F.col("_blocks")).cast("int").alias("_block")
    )
    return right.join(left, ["a", "_block"]).where(similar("_left", "_right")).select("a", "b")


def similarity_links(texts: list[str], groups: np.ndarray) -> list[tuple[int, int]]:
    """Positions of similar ``texts`` in different ``groups``: links enough to join all groups that are linked at all."""
    sets = [shingles(text) for text in texts]
    sizes, owner = np.array([len(s) for s in sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, texts_with = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only runs of words that several texts hold can be shared.
    column, owner = column[texts_with[column] > 1], owner[texts_with[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, column[-1] + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[owner[part], column[part] - first] = 1
        shared += holds @ holds.T
    similar = np.triu(100 * shared >= LEAST_PERCENT * (sizes[:, None] + sizes - shared), 1)
    pairs, groups, links = np.argwhere(similar), groups.copy(), []
    while len(pairs := pairs[groups[pairs[:, 0]] != groups[pairs[:, 1]]]):
        a, b = pairs[0]
        links.append((a, b))
        groups[groups == groups[b]] = groups[a]
    return links


def linked_in_blocks(placed: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a, b`` that join groups of ``placed(band, class, component)``, found on the full sets.

    In each band the classes outside its largest group meet all of its classes. Both sides are dealt into blocks, so
    a task compares about twice ``SIDE`` texts, and a group that is joined already costs one more copy at most for
    each block of the others.
    """
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("_n")).groupBy("band").agg(
        F.max(F.struct("_n", "component")).alias("_main"), F.sum("_n").alias("_all"))
    blocks = sizes.select(
        "band", F.col("_main.component").alias("_main"), F.ceil(F.col("_all") / SIDE).alias("_columns"),
        F.ceil((F.col("_all") - F.col("_main._n")) / SIDE).alias("_rows"))
    row, column = F.pmod(F.xxhash64("class"), F.col("_rows")), F.pmod(F.xxhash64("class"), F.col("_columns"))
    across = F.transform(F.sequence(F.lit(0), F.col("_columns") - 1), lambda c: F.struct(row.alias("row"), c.cast("long").alias("column")))
    down = F.transform(F.sequence(F.lit(0), F.col("_rows") - 1), lambda r: F.struct(r.cast("long").alias("row"), column.alias("column")))
    met = F.when(F.col("component") != F.col("_main"), F.array_union(across, down)).otherwise(down)
    dealt = placed.join(blocks, "band").select("band", "class", "component", F.explode(met).alias("_block"))

    def link(members: pd.DataFrame) -> pd.DataFrame:
        names = members["class"].to_list()
        links = similarity_links(members["text"].to_list(), pd.factorize(members["component"])[0])
        return pd.DataFrame([(names[a], names[b]) for a, b in links], columns=["a", "b"])

    texts = placed.select("class").distinct().join(classes.select("class", "doc_id"), "class").join(
        docs.select("doc_id", "text"), "doc_id").select("class", "text")
    return dealt.join(texts, "class").groupBy("band", "_block").applyInPandas(link, "a binary, b binary")


def nearest_centres(members: DataFrame, packed: DataFrame) -> DataFrame:
    """``a, b``: for each class ``b``, the most similar centre ``a`` of the bands that it is in.

    A band's centre is the class that shares most bands with most others. In a
    group of edited copies that is the text closest to their common original,
    so it links to most of them even where they hardly link to each other.
    """
    scores = members.groupBy("class").agg(F.sum("_size").alias("_score"))
    centres = members.join(scores, "class").groupBy("band").agg(F.max(F.struct("_score", "class"))["class"].alias("a"))
    pairs = members.join(centres, "band").select("a", F.col("class").alias("b")).where("a != b").distinct()
    estimate = estimated_similarity(F.col("packed"), F.col("_packed"))
    return (
        pairs.join(packed.withColumnRenamed("class", "b"), "b")
        .join(packed.select(F.col("class").alias("a"), F.col("packed").alias("_packed")), "a")
        .withColumn("_estimate", estimate).where(F.col("_estimate") >= LEAST_ESTIMATE)
        .groupBy("b").agg(F.max(F.struct("_estimate", "a"))["a"].alias("a")).select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id among all documents reachable over links;
    ``kept`` holds for that document alone.
    """
    signed = stored(signatures(docs))
    classes = stored(
        signed.where(F.col("class").isNotNull()).groupBy("class").agg(
            F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands"), F.min("packed").alias("packed")
        )
    )
    members = classes.select("class", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    members = stored(members.join(sizes, "band"))
    packed = classes.select("class", "packed")
    first = stored(nearest_centres(members, packed))
    links = stored(confirmed(first, classes, docs))
    groups = connected_components(links)

    # Classes that share a band and are still apart.
    placed = members.select("class", "band").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("_lo"), F.max("component").alias("_hi"), F.count(F.lit(1)).alias("_size")
    ).where("_lo < _hi").select("band", "_size")
    apart = stored(placed.join(mixed, "band"))
    few = apart.where(F.col("_size") <= SMALL_BAND).join(packed, "class")
    other = few.select("band", F.col("class").alias("a"), F.col("packed").alias("_packed"), F.col("component").alias("_other"))
    second = few.withColumnRenamed("class", "b").join(other, "band").where(
        (F.col("a") < F.col("b")) & (F.col("component") != F.col("_other"))
        & (estimated_similarity(F.col("packed"), F.col("_packed")) >= LEAST_ESTIMATE)
    ).select("a", "b").distinct()
    more = confirmed(second, classes, docs)
    many = apart.where(F.col("_size") > SMALL_BAND)
    if not many.isEmpty():
        more = more.union(linked_in_blocks(many, classes, docs))
    groups = connected_components(links.union(more))

    ends = classes.select("class", "doc_id").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    smallest = ends.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = ends.join(smallest, "component").select("class", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "class").join(labels, "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every stored document."""
    return near_duplicates(read_table(spark, root, "documents"))
