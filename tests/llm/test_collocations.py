import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcensus.llm import collocations
from tests.conftest import data_dir


def by_hand(rows, least, top):
    """All phrases counted one by one, scored with Python's integers."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    around[part] = max(around[part], a)
        kept = []
        for p, a in candidates.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * around[p] < 50 * a:
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_stored_documents(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()
    got = sorted(tuple(r) for r in collocations.document_collocations(spark, root).collect())
    assert got == by_hand(docs, 10, 2000) and len(got) > 100


@pytest.mark.parametrize("shard_words", [1, 7, 1 << 20])
def test_shards_add_up(spark, shard_words):
    words = np.random.default_rng(3).choice(["a", "B", "c,", "d.\n", "é你", "e\x1cf", "--"], 600)
    texts = [" ".join(part) for part in np.array_split(words, 9)]
    rows = [("en", t) for t in texts] + [(None, texts[0])] * 2 + [("en", None), ("en", ""), ("de", " .\t. "), ("de", "x" * 300_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clash"))
    counted = collocations.with_phrase(collocations.count_phrases(docs, 3, shard_words))
    got = {(r.lang, r.phrase): r.n for r in counted.where("length > 0").collect()}
    want = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,\n]", (text or "").replace("B", "b")):
            found = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                want.update((lang or "und", " ".join(found[i:i + size])) for i in range(len(found) - size + 1))
    assert got == dict(want)


def test_ties_overlaps_and_empty_tables(spark):
    rows = [("en", "go go go go"), ("en", "new york city! new york city"), ("en", "ab cd. ab cd. ab ef"), ("de", "ab cd ab cd")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in collocations.mine_collocations(docs, least=2).collect())
    assert got == by_hand(rows, 2, 2000)
    assert ("en", "new york city") in {r[:1] + r[2:3] for r in got} and ("en", "new york") not in {r[:1] + r[2:3] for r in got}
    assert len(collocations.mine_collocations(docs, least=2, top=1).collect()) == 2
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("a, left, right", [(3_000_000_019, 4_000_000_007, 5_000_000_029), (10**15 - 1, 10**15 - 1, 10**15), (1, 3, 7)])
def test_scores_of_counts_beyond_64_bits(spark, a, left, right):
    counts = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert counts.select(collocations.millionths("a", "l", "r")).head()[0] == 10**6 * a * a // (left * right)
