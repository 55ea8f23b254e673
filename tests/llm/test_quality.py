import random

import pytest

from cellcensus.llm import quality

PROSE = ("It was late in the year and the road to the village had turned to mud. The carts of the farmers stood in a "
         "row, for it is hard to move a load of hay in that season, and the men had gone to look for a fire. ")


def count_by_hand(text):
    words = (text or "").encode().split()
    words = [w.decode() for w in words]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = {}, set()
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered |= {j for i in places for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def texts():
    rng = random.Random(7)
    out = [None, "", "  \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40,
           "é ü # $ß | 漢字 <b>", "same line\nsame line\n\n \nsame line \nsame line", "\x0b\x0c\r a\x1fb"]
    for _ in range(60):
        out.append("".join(rng.choice(["a", "b", "c "]) + rng.choice([" ", "\n", " ", "#"]) for _ in range(rng.randint(1, 90))))
    return out + [PROSE * 3, PROSE * 400]


def test_counts_match_counting_by_hand(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge_quality(docs).select("doc_id", "quality.*").collect()}
    for doc_id, text in rows:
        r = got[doc_id]
        expected = count_by_hand(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, repr(text)[:80]
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


# Deliberately spoiled versions of running text, made up for the tests.
@pytest.mark.parametrize("spoil, kept", [
    (lambda t: t, True),
    (lambda t: t.upper(), False),
    (lambda t: " | ".join(w for w in t.split() if len(w) > 3), False),
    (lambda t: " ".join(w + "%%%" for w in t.split()), False),
    (lambda t: " ".join(t.split()[:30]).upper(), True),
])
def test_text_that_strays_from_its_language(spark, spoil, kept):
    words = PROSE.split()
    text = spoil(" ".join(words + [w + "s" for w in reversed(words)]))
    docs = spark.createDataFrame([(text, 1, "clash")], "text string, _row int, _words string")
    row = quality.judge_quality(docs).collect()[0]
    assert (row.text, row._row, row._words) == (text, 1, "clash")
    assert row.quality.kept == kept


# Written for the tests; words are shuffled so that longer texts don't repeat themselves.
SAMPLES = [
    ("Był późny wieczór i droga do wsi zamieniła się w błoto. Wozy rolników stały w rzędzie, bo trudno jest przewieźć "
     "siano o tej porze roku, a mężczyźni poszli szukać ognia. Stara kobieta siedziała przy oknie i patrzyła na deszcz.", True),
    ("Yılın sonuydu ve köye giden yol çamura dönmüştü. Çiftçilerin arabaları bir sıra halinde duruyordu, çünkü bu mevsimde "
     "saman taşımak zordur. Yaşlı kadın pencerenin yanında oturuyor ve sabahtan beri yağan yağmura bakıyordu.", True),
    ("Была поздняя осень, и дорога в деревню превратилась в грязь. Телеги крестьян стояли в ряд, потому что в это время "
     "года трудно возить сено, и мужчины ушли искать огонь. Старая женщина сидела у окна и смотрела на дождь.", True),
    ("Era tardi e la strada per il villaggio era diventata fango. I carri dei contadini stavano in fila, perché è difficile "
     "spostare un carico di fieno in quella stagione. La vecchia sedeva alla finestra e guardava la pioggia che cadeva.", True),
    ("كان الوقت متأخرا في السنة، وكان الطريق إلى القرية قد تحول إلى طين. وقفت عربات الفلاحين في صف، لأنه من الصعب نقل "
     "التبن في هذا الموسم، وذهب الرجال للبحث عن النار.", True),
    ("साल का अंत था और गाँव की सड़क कीचड़ में बदल गई थी। किसानों की गाड़ियाँ एक कतार में खड़ी थीं, क्योंकि इस मौसम में घास "
     "ले जाना कठिन है। बूढ़ी औरत खिड़की के पास बैठी थी और बारिश देख रही थी।", True),
    ("Была # поздняя %% осень, | и *** дорога & в << деревню $$ превратилась ## в | грязь.", False),
    ("Garden furniture, wooden chairs, outdoor tables, discount delivery, summer collection, kitchen storage, shelves, "
     "bedroom lighting, curtains, carpets, bathroom mirrors, office desks, leather sofas, cushions, blankets, pillows, "
     "mattress frames, dining benches, plants, pottery, baskets, candles, lamps. Cheap shipping on every order.", False),
]


def test_languages_without_reference_are_not_held_to_another(spark):
    rng, rows = random.Random(3), []
    for i, (sample, _) in enumerate(SAMPLES):
        words = sample.split()
        rows.append((i, " ".join(w for _ in range(-(-220 // len(words))) for w in rng.sample(words, len(words)))))
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in judged.select("doc_id", "quality.*").collect():
        assert not row.base_failed
        assert row.kept == SAMPLES[row.doc_id][1], row


def test_divergence_is_zero_for_equal_and_one_for_disjoint(spark):
    from pyspark.sql import functions as F

    df = spark.range(1).select(
        quality.divergence([F.lit(1), F.lit(3)], F.lit(4), [0.25, 0.75]).alias("same"),
        quality.divergence([F.lit(4), F.lit(0)], F.lit(4), [0.0, 1.0]).alias("apart"),
    )
    assert tuple(df.first()) == pytest.approx((0.0, 1.0))


def test_no_python_and_no_shuffle(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = quality.judge_quality(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert quality.judge_quality(docs.limit(0)).count() == 0
