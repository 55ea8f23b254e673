"""Rules that tell running text from junk, by counts and by how far a text strays from its language.

Two histograms of each document are compared with those of written languages:
the classes of its characters, and how often the language's most common words
occur. The distance is the Jensen-Shannon divergence in bits, from 0 for equal
histograms to 1 for disjoint ones; the closest language counts. Symbol noise,
shouting and word lists stray far in one or the other. Histograms of short
texts say little, so the comparison starts at a least number of words.

Other languages are not held against these references. Scripts without capitals
have character shares of their own, and missing common words count only where
the letters of a text are those of a language whose common words are known.

Before that, texts that are too short or mostly repeat themselves fail outright.

Everything is computed by Spark's own functions, one document at a time and
without a shuffle. A null text has no words and fails as too short. Repeated
rows are judged each on their own; other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.sources.tables import read_table

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Words from which the histogram of characters, and that of words, is compared.
LEAST_FOR_CHARACTERS = 80
LEAST_FOR_WORDS = 200
MOST_CHARACTER_DIVERGENCE = 0.037
MOST_WORD_DIVERGENCE = 0.07
#: How far the letters of a text may be from those of a language that it counts as written in.
MOST_LETTER_DIVERGENCE = 0.04

#: Shares of lower-case letters, capitals, digits, white space, punctuation and other characters in prose.
CHARACTER_SHARES = {
    "en": (0.775, 0.025, 0.005, 0.165, 0.029, 0.001),
    "de": (0.785, 0.050, 0.005, 0.135, 0.024, 0.001),
    "fr": (0.775, 0.025, 0.005, 0.160, 0.034, 0.001),
    "es": (0.780, 0.025, 0.005, 0.160, 0.029, 0.001),
}

#: The same for scripts without capitals, whose letters count as lower-case ones, with and without spaces between words.
CASELESS_SHARES = {
    "spaced": (0.795, 0.0, 0.005, 0.170, 0.029, 0.001),
    "unspaced": (0.890, 0.0, 0.010, 0.035, 0.064, 0.001),
}

#: Shares in per cent that each language's most common words have of all words in prose.
WORD_PERCENT = {
    "en": {"the": 6.5, "of": 3.4, "and": 2.9, "to": 2.6, "a": 2.2, "in": 2.0, "is": 1.2, "that": 1.1, "it": 1.0, "for": 0.9},
    "de": {"der": 3.5, "die": 3.4, "und": 2.8, "in": 1.9, "den": 1.3, "von": 1.1, "zu": 1.1, "das": 1.0, "sich": 0.8, "mit": 0.8},
    "fr": {"de": 5.0, "la": 3.0, "le": 2.5, "et": 2.2, "les": 2.0, "en": 1.5, "des": 1.4, "un": 1.2, "du": 1.1, "une": 1.0},
    "es": {"de": 6.0, "la": 3.8, "que": 3.2, "el": 2.8, "en": 2.6, "y": 2.5, "los": 1.7, "las": 1.1, "se": 1.1, "del": 1.1},
    "it": {"di": 3.5, "e": 2.8, "che": 2.0, "la": 1.8, "il": 1.7, "a": 1.6, "in": 1.5, "un": 1.2, "per": 1.1, "del": 1.0},
    "nl": {"de": 5.5, "van": 2.6, "en": 2.4, "het": 2.4, "een": 2.3, "in": 2.0, "is": 1.3, "dat": 1.1, "te": 1.1, "op": 1.0},
    "pt": {"de": 4.6, "a": 3.4, "e": 3.0, "o": 3.0, "que": 2.6, "do": 2.0, "da": 1.9, "em": 1.6, "um": 1.1, "para": 1.0},
}

#: Shares in per cent of the letters a to z in prose; accented letters are the rest.
LETTERS = "abcdefghijklmnopqrstuvwxyz"
LETTER_PERCENT = {
    "en": (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.3, 0.1, 1.9, 0.1),
    "de": (6.5, 1.9, 2.7, 5.1, 16.4, 1.7, 3.0, 4.6, 6.6, 0.3, 1.4, 3.4, 2.5, 9.8, 2.6, 0.7, 0.0, 7.0, 7.3, 6.2, 4.2, 0.8, 1.9, 0.0, 0.0, 1.1),
    "fr": (7.6, 0.9, 3.3, 3.7, 14.7, 1.1, 0.9, 0.7, 7.5, 0.6, 0.1, 5.5, 3.0, 7.1, 5.8, 2.5, 1.4, 6.7, 7.9, 7.2, 6.3, 1.8, 0.0, 0.4, 0.1, 0.3),
    "es": (11.5, 2.2, 4.0, 5.0, 12.2, 0.7, 1.8, 0.7, 6.2, 0.5, 0.0, 5.0, 3.2, 6.7, 8.7, 2.5, 0.9, 6.9, 8.0, 4.6, 2.9, 1.1, 0.0, 0.2, 1.0, 0.5),
}

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Removed from the text in this order; what remains at the end is the last class.
CLASSES = (r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", SPACE, r"[\p{Lo}\p{Lm}\p{M}]+",
           r"[\p{L}.,;:!?'\"()\-–—«»„“”’¿¡،؛؟۔।॥、。，；：！？「」『』《》（）]+")


def divergence(counts: list[Column], total: Column, shares: list[float]) -> Column:
    """Jensen-Shannon divergence in bits of the histogram ``counts`` from ``shares``; both sum to their total."""
    def part(p: Column, middle: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)

    terms = []
    for count, share in zip(counts, shares):
        p, q = count / total, F.lit(share)
        middle = (p + q) / 2
        terms += [part(p, middle), part(q, middle)]
    return reduce(lambda a, b: a + b, terms) / 2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once a row even where ``body`` reads it for each array element."""
    return F.transform(F.array(value), body)[0]


def _in_known_language(text: Column) -> Column:
    """Whether the letters of ``text`` occur as often as in a language whose common words are known."""
    def distance(letters: Column, percent: tuple[float, ...]) -> Column:
        total = F.greatest(F.length(letters), F.lit(1))
        counts = F.transform(F.split(F.lit(LETTERS), ""), lambda c: F.length(letters) - F.length(F.replace(letters, c, F.lit(""))))
        shares = F.array(*[F.lit(p / 100) for p in percent])
        apart = F.zip_with(counts, shares, lambda count, share: divergence([count], total, [share]))
        return F.aggregate(apart, F.lit(0.0), lambda a, b: a + b)

    return _let(
        F.regexp_replace(F.lower(text), r"\P{L}+", ""),
        lambda letters: F.least(*[distance(letters, percent) for percent in LETTER_PERCENT.values()]) <= MOST_LETTER_DIVERGENCE,
    )


def _equals(word: str) -> Callable[[Column], Column]:
    return lambda other: other == word


def _with_counts(docs: DataFrame, text: str) -> DataFrame:
    """Per document: the counts that the rules read. Each step reads the columns of the one before it."""
    out = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    out = out.withColumn("_bare", F.btrim("_text", F.lit(" \t\n\x0b\f\r")))
    out = out.withColumn("_words", F.when(F.length("_bare") > 0, F.split("_bare", SPACE)).otherwise(F.array().cast("array<string>")))

    # Characters by class: each class is what its removal shortens the rest of the text by.
    out = out.withColumn("_left0", F.col("_text"))
    for i, pattern in enumerate(CLASSES):
        out = out.withColumn(f"_left{i + 1}", F.regexp_replace(f"_left{i}", pattern, ""))
    out = out.withColumns({f"_class{i}": F.length(f"_left{i}") - F.length(f"_left{i + 1}") for i in range(len(CLASSES))})
    out = out.withColumn(f"_class{len(CLASSES)}", F.length(f"_left{len(CLASSES)}"))
    symbols = F.length(f"_left{len(CLASSES)}") - F.length(F.regexp_replace(f"_left{len(CLASSES)}", SYMBOLS, ""))

    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.length("_text") - F.col("_class3")).cast("long"),
        "n_symbols": symbols.cast("long"),
        "_lines": lines,
    })
    out = out.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    return _with_common_words(_with_repeats(out))


def _with_repeats(out: DataFrame) -> DataFrame:
    """``n_repeat_words``: words inside windows of eight that occur twice or more."""
    window = REPEAT_WINDOW
    starts = F.when(F.col("n_words") >= window, F.sequence(F.lit(1), (F.col("n_words") - window + 1).cast("int")))
    windows = _let(
        F.transform("_words", lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window))),
    )
    out = out.withColumn("_windows", windows)
    # Few texts repeat a window; only those are searched for where.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    in_order = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(ordered: Column) -> Column:
        def same(item: Column, k: Column) -> Column:
            twin = (F.get(ordered, k - 1)["h"] == item["h"]) | (F.get(ordered, k + 1)["h"] == item["h"])
            return F.coalesce(twin, F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, same), lambda item: item["i"]))

    def reach(starts: Column) -> Column:
        return F.transform(starts, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - at, F.lit(window))))

    covered = F.when(repeats, _let(_let(in_order, repeated), reach))
    return out.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    )


def _with_common_words(out: DataFrame) -> DataFrame:
    """``_common``: the words that are common in any of the languages, in lower case."""
    common = sorted({word for words in WORD_PERCENT.values() for word in words})
    lower = F.transform("_words", lambda w: F.lower(w))
    return out.withColumn("_common", F.filter(lower, lambda w: w.isin(common)))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``.

    Its fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed``, ``character_divergence``, ``word_divergence`` and ``kept``.
    An existing column called ``quality`` is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    counted = _with_counts(docs.select(row.alias("_row"), F.col(text).alias("_source")), "_source")

    characters = F.greatest(F.length("_text"), F.lit(1))
    lower, capitals, digits, space, caseless, *others = [F.col(f"_class{i}") for i in range(len(CLASSES) + 1)]
    classes = [lower + caseless, capitals, digits, space, *others]

    def closest(references: dict[str, tuple[float, ...]]) -> Column:
        return F.least(*[divergence(classes, characters, list(shares)) for shares in references.values()])

    counted = counted.withColumn(
        "character_divergence",
        F.when(caseless > lower + capitals, closest(CASELESS_SHARES)).otherwise(closest(CHARACTER_SHARES)),
    )
    every = sorted({word for words in WORD_PERCENT.values() for word in words})
    names = {word: f"_word{i}" for i, word in enumerate(every)}
    counted = counted.withColumns(
        {name: F.size(F.filter("_common", _equals(word))) for word, name in names.items()}
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    distances = []
    for percent in WORD_PERCENT.values():
        counts = [F.col(names[word]) for word in percent]
        rest = words - reduce(lambda a, b: a + b, counts)
        shares = [p / 100 for p in percent.values()]
        distances.append(divergence([*counts, rest], words, [*shares, 1 - sum(shares)]))
    counted = counted.withColumn("word_divergence", F.least(*distances)).withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT),
    )
    odd_characters = (F.col("n_words") >= LEAST_FOR_CHARACTERS) & (F.col("character_divergence") > MOST_CHARACTER_DIVERGENCE)
    few_common = (F.col("n_words") >= LEAST_FOR_WORDS) & (F.col("word_divergence") > MOST_WORD_DIVERGENCE)
    odd_words = F.when(few_common, _in_known_language(F.col("_text"))).otherwise(F.lit(False))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
              "character_divergence", "word_divergence"]
    verdict = F.struct(*fields, (~F.col("base_failed") & ~odd_characters & ~odd_words).alias("kept"))
    return counted.select("_row", verdict.alias("_quality")).select(
        *[F.col("_row")[c].alias(c) for c in docs.columns if c != "quality"], F.col("_quality").alias("quality")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "quality.*")
