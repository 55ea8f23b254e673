import random

from cellcensus.llm import language

# Invented words for two made-up languages.
ONE, TWO = "lorna maresh tolun berin sakal dorum".split(), "xiqua zywo quixu vywiz ixuqo wuzyx".split()


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(words, k=30)), lang) for lang, words in (("one", ONE), ("two", TWO)) for _ in range(20)]
    train = spark.createDataFrame(rows[::2] + [(None, "one"), ("xi", None)], "text string, lang string")
    test = spark.createDataFrame(rows[1::2] + [(None, "und"), ("", "und"), ("12 !", "und")], "text string, expected string")
    got = language.predict_language(test, language.learn_profiles(train)).select("expected", "language.*").collect()
    assert len(got) == 23
    assert all(r.lang_pred == r.expected and 0 <= r.score <= 1 for r in got)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([("some text", "en")], "text string, lang string")
    row = language.predict_language(docs, language.learn_profiles(docs.limit(0))).first()
    assert tuple(row.language) == ("und", 0.0)
    assert language.predict_language(docs.limit(0), language.learn_profiles(docs)).count() == 0
