import zlib

import numpy as np
from pyspark.sql import functions as F

from cellcensus.llm import toxicity
from tests.conftest import data_dir


def test_held_out_documents_of_the_stored_tables(spark):
    root = data_dir("sf0.1")
    got = {r.doc_id: r for r in toxicity.document_toxicity(spark, root).collect()}
    assert len(got) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").dropna().collect()}
    unseen = [(labels[i], r.predicted) for i, r in got.items() if r.held_out and i in labels]
    caught = [p for toxic, p in unseen if toxic]
    assert sum(caught) > 0.8 * len(caught)
    assert sum(p for toxic, p in unseen if not toxic) < 0.01 * len(unseen)


def test_terms_that_count_only_together(spark):
    """Made-up texts that are labelled toxic if they hold both of two words or neither, which no sum of weights can tell."""
    random = np.random.default_rng(1)
    filler = [f"word{i}" for i in range(30)]
    rows = []
    for i in range(1200):
        insult, group = random.integers(0, 2, 2)
        words = [*random.choice(filler, 12), *["fiends"] * insult, *["travellers"] * group]
        rows.append((i, " ".join(random.permutation(words)), int(insult == group)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 900"))
    right = [(score(text) >= 0.5) == bool(toxic) for _, text, toxic in rows[900:]]
    # Adding up weights can't be right in more than three of the four cases.
    assert np.mean(right) > 0.95


def test_scores_follow_the_definition():
    random = np.random.default_rng(2)
    slots = np.full(1 << toxicity.BITS, -1)
    words = ["a", "bb", "ccc", "d1"]
    slots[[toxicity.text_terms(w)[0] for w in words]] = range(4)
    model = toxicity.FactorizationMachine(slots, 0.3, random.normal(size=4), random.normal(size=(4, 8)))
    total = 0.3 + model.weights[:3].sum() + sum(model.factors[i] @ model.factors[j] for i in range(3) for j in range(i))
    assert np.isclose(model.score("CCC, bb! a (bb) zzz"), 1 / (1 + np.exp(-total)))
    assert model.score(None) == model.score("") == model.score(" ;-) ") == 1 / (1 + np.exp(-0.3))


def test_odd_rows(spark):
    texts = [(1, "you fool"), (2, "fine day"), (3, None), (4, ""), (None, "you fool"), (5, "fool " * 200_000), (1, "you fool")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 0), (None, 1), (99, 1)], "doc_id long, toxic int")
    score = toxicity.fit_toxicity(docs, labels)
    got = docs.select(toxicity.score_toxicity(docs, score).alias("score")).collect()
    assert len(got) == 7 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.fit_toxicity(docs, labels.limit(0))("you fool") == 0.0
    assert toxicity.fit_toxicity(docs, labels.where("toxic = 1"))("fine day") == 1.0
    assert toxicity.fit_toxicity(docs.limit(0), labels)(None) == 0.0
