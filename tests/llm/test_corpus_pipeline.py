import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and to a in is that it for".split()


def test_stages_keep_clean_documents_and_lose_copies(spark, tmp_path):
    rng = random.Random(2)

    def prose():
        return " ".join(rng.choice(COMMON) if rng.random() < 0.3 else f"w{''.join(rng.choices('abcdeilmnorst', k=6))}" for _ in range(60))

    clean = [(i, prose(), "en", f"s{i % 3}", 1) for i in range(30)]
    copies = [(100 + i, clean[i][1] + " end", None, None, None) for i in range(5)]
    # A made-up credential.
    secret = (200, prose() + " password = k8Jx02LmQz71", "en", "s0", 1)
    odd = [(300, None, None, None, None), (301, "", "en", "s1", 0), (None, prose(), "en", None, 1), (3, prose(), "en", "s0", 1)]
    rows = [*clean, *copies, secret, *odd, clean[0]]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = sorted((r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    assert seen["quality_rules"] == sorted([-1, 0, 3, 200, *range(30), *range(100, 105)])
    assert seen["near_duplicates"] == seen["secrets"] == sorted([-1, 3, 200, *range(30)])
    assert set(seen["source_mix"]) <= set(seen["secrets"])
    assert not docs.where("text like '%k8Jx02LmQz71%'").count()

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert packed.count() >= len(set(seen["source_mix"]))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
