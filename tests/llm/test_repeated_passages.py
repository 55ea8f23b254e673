import random

from cellcensus.llm import repeated_passages


def by_hand(rows):
    texts = {d: (t or "").encode().split() for d, t in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - 12):
            first.setdefault(tuple(texts[d][i:i + 13]), d)
    out = {}
    for d, words in texts.items():
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < d for j in range(i, i + 13)}
        out[d] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_matches_comparing_all_windows(spark):
    rng = random.Random(11)
    passages = [[f"p{rng.randrange(30)}" for _ in range(n)] for n in (12, 13, 14, 40, 300)]
    rows = [(0, None), (1, ""), (2, "\n one\t"), (3, "same " * 50), (4, "same " * 13), (5, "same " * 12), (6, "Same " * 20)]
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(passages)[rng.randint(0, 3):] + [f"é{rng.randrange(10**6)}" for _ in range(rng.randint(0, 9))]
        rows.append((10 + i, rng.choice([" ", "\n", "  \x0b"]).join(words)))
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, hash int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert got == by_hand(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 20)]
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark):
    rng = random.Random(5)
    copied = [str(rng.random()) for _ in range(40)]
    rows = [(i, " ".join([str(rng.random()), *copied, str(rng.random())])) for i in range(20)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(r.n_removed for r in kept.collect()) == [0] + [40] * 19
        plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("ReusedExchange") == 1


def test_neighbouring_windows_are_compared_together():
    rng = random.Random(6)
    texts = [" ".join(str(rng.random()) for _ in range(n)).encode() for n in (500, 0, 12, 13, 900)] + [b"same " * 99]
    found = repeated_passages.stretches(texts)
    assert found.count.sum() == len(found.windows) == 488 + 1 + 888 + 87
    assert len(found.text) < len(found.windows) / 3
    alone = [repeated_passages.stretches([text]) for text in texts]
    assert found.content.tolist() == [c for one in alone for c in one.content.tolist()]
    assert found.text.tolist() == [i for i, one in enumerate(alone) for _ in one.content]
