import random

import numpy as np
import pytest

from cellcensus.llm import components, near_duplicates


def by_hand(rows):
    """Components over all pairs, from sets of word runs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


@pytest.mark.parametrize("small_band, side", [(32, 500), (1, 6)])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, small_band, side):
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", small_band)
    monkeypatch.setattr(near_duplicates, "SIDE", side)
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "ONE\ttwo"), (5, "one two three"), (6, "é É"), (7, "É é")]
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    drift = list(base)
    for i in range(60):
        # A chain whose ends share little: each text changes one word more than the one before.
        drift[(i * 37) % 200] = f"new{i}"
        rows.append((100 + i, " ".join(drift)))
    rows += [(300 + i, " ".join(base[:100 + 5 * i])) for i in range(20)]
    rows += [(400 + i, " ".join(f"x{rng.randrange(50)}" for _ in range(rng.randint(1, 60)))) for i in range(40)]
    rows += [(500 + i, rows[70][1]) for i in range(30)]
    docs = spark.createDataFrame([(t, "x", d) for d, t in rows], "text string, class string, doc_id long")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == by_hand(rows)


def test_links_join_all_groups_that_are_linked():
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(120)] = f"new{i}"
        texts.append(" ".join(words))
    groups = np.arange(60) // 2
    label = list(groups)
    for a, b in near_duplicates.similarity_links(texts, groups):
        old, new = label[b], label[a]
        assert old != new
        label = [new if at == old else at for at in label]
    want = by_hand([*enumerate(texts)])
    linked = {(a, b) for a in want for b in want if want[a][1] == want[b][1]}
    assert all(label[a] == label[b] for a, b in linked) and len({*label}) > 1


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 3


@pytest.mark.parametrize("links, expected", [
    ([], {}),
    ([(i, i + 1) for i in range(40)], {i: 0 for i in range(41)}),
    ([(5, i) for i in range(6, 30)] + [(1, 2), (3, 3)], {**{i: 5 for i in range(5, 30)}, 1: 1, 2: 1}),
])
def test_components(spark, links, expected):
    table = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in components.connected_components(table).collect()} == expected
