import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellcensus.llm import mixing
from cellcensus.llm.ranking import with_rank, words_in


def brute_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, fix what exceeds its limit, and reshare, until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] >= most * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = float(most * sizes[s])
            left -= target[s]
            free.discard(s)
    return target


def sized(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_resharing_by_hand(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 3, 50, 1000, 20000]) for s in ["b", "a", "ä", "Z", None, "", "c"]}
    df = sized(spark, [(i, s, n) for i, (s, n) in enumerate(sizes.items())])
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(brute_targets(sizes))


def test_sources_meet_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", None]), int(rng.lognormvariate(5, 1.2))) for i in range(4000)]
    rows += [(10_000 + i, "a", 300) for i in range(2000)] + [(20_000, "d", 0), (20_001, "d", 7)]
    out = mixing.mix_copies(sized(spark, rows)).collect()
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows)
    source, taken, target, largest = {r[0]: r[1] for r in rows}, defaultdict(int), {}, defaultdict(int)
    for r in out:
        assert 0 <= r.copies <= 3
        s = source[r.doc_id]
        taken[s] += r.copies * r["size"]
        target[s] = r.target
        largest[s] = max(largest[s], r["size"])
    for s in taken:
        assert abs(taken[s] - target[s]) <= 2 * largest[s] + 1e-5 * target[s]
    again = mixing.mix_copies(sized(spark, rows[::-1])).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in out}


def test_rates_tilt_by_size(spark):
    rows = [(i, "a", 10 * (i + 1)) for i in range(50)] + [(100 + i, "b", 10 * (i + 1)) for i in range(50)]
    out = {r.doc_id: r.rate for r in mixing.mix_copies(sized(spark, rows)).collect()}
    assert out[0] > out[49] and out[100] < out[149]


def test_empty_table_and_repeated_rows(spark):
    assert mixing.mix_copies(sized(spark, [])).count() == 0
    assert mixing.mix_copies(sized(spark, [(1, "a", 5), (1, "a", 5), (2, None, 0)])).count() == 3


def test_ranks_are_gapless_for_a_hot_key(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 7).alias("k"))
    out = with_rank(df, ["k"], ["id"], "r", blocks=16).groupBy("k").agg(F.sort_array(F.collect_list("r")).alias("r"))
    for row in out.collect():
        assert row.r == list(range(len(row.r)))


def test_word_count(spark):
    texts = [None, "", " \n", "a", " a\tb\x0bc ", "a b c"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(words_in(F.col("t"))).collect()] == [0, 0, 0, 1, 3, 2]
