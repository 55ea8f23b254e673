"""Mix sources to target shares of words by entropy balancing.

Each source gets a target number of words. Among all ways to reach the targets,
entropy balancing picks the document rates that stray least from taking every
document once: each rate is an exponential of the document's size times one
multiplier per source, held at a largest number of repeats. The multipliers
solve a smooth dual problem by Newton's method; every step sums gradient and
curvature over the whole corpus, pre-counted by source and size.

Rates then become whole copies. Documents of a source are lined up by size and
their rates added up; a document gets a copy each time the running sum passes a
half. Neighbours in that line are of like size, so a source ends within about
one document of its target, and the same input always gives the same copies.

Null sources form a source of their own, sorted last. A null text has no words;
documents without words are taken once. Repeated rows count each on their own.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcensus.llm.ranking import with_rank, words_in
from cellcensus.sources.tables import read_table
from cellcensus.sources.workspace import cut_lineage

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Share of its target by which a source's expected words may miss it when the solver stops.
TOLERANCE = 1e-6
#: A multiplier beyond any that a solution needs.
FAR = 1e9


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_no, source_size, target`` for every source of ``sized(source, size)``.

    Sources in code-point order take the weights in turn and share all words by
    them. A target stops at ``max_repeats`` times its source's words; what it
    leaves goes to the others by weight. One row per source is all this handles.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_no", F.row_number().over(everything) - 1
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("_weight", F.get(cycle, F.col("source_no") % len(weights))).withColumn(
        "_most", (F.col("source_size") * max_repeats).cast("double")
    )
    # In the order in which rising shares hit their limits, a source stops at its limit if the share
    # left for it and all later ones exceeds that limit; the first that doesn't sets the level for the rest.
    line = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    whole = Window.partitionBy()
    earlier = F.coalesce(F.sum("_most").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("_weight").over(line.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - earlier) / later
    levelled = sources.withColumn("_level", level).withColumn(
        "_free", F.col("_most") > F.col("_level") * F.col("_weight")
    )
    first = F.min(F.when(F.col("_free"), F.struct(F.col("_most") / F.col("_weight"), "source_no", "_level"))).over(whole)
    return levelled.withColumn("_shared", F.coalesce(first["_level"], F.lit(0.0))).select(
        "source", "source_no", "source_size",
        F.when(F.col("_free"), F.col("_shared") * F.col("_weight")).otherwise(F.col("_most")).alias("target"),
    )


def _rate(multiplier: Column, scaled_size: Column, max_repeats: int) -> Column:
    return F.least(F.lit(float(max_repeats)), F.exp(F.least(multiplier * scaled_size, F.lit(50.0))))


def solve_multipliers(sizes: DataFrame, targets: DataFrame, max_repeats: int = MAX_REPEATS,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """``source_no, scale, multiplier`` that make each source's expected words meet its target.

    ``sizes`` counts documents as ``source_no, size, docs``. Newton steps are kept
    inside a bracket that shrinks with every step, so the loop always ends. Sums
    are taken in decimals: they don't depend on the order in which tasks finish.
    """
    exact = "decimal(38,9)"
    scales = sizes.where(F.col("size") > 0).groupBy("source_no").agg(
        (F.sum((F.col("size") * F.col("size") * F.col("docs")).cast("decimal(38,0)")).cast("double")
         / F.sum(F.col("size") * F.col("docs"))).alias("scale")
    )
    at_limit = F.col("target") >= F.col("source_size") * max_repeats
    state = cut_lineage(
        targets.where(F.col("source_size") > 0).join(scales, "source_no").select(
            "source_no", "scale", "target",
            # At its limit, a source takes every document as often as allowed.
            F.when(at_limit, FAR).otherwise(0.0).alias("multiplier"),
            F.lit(-FAR).alias("low"), F.lit(FAR).alias("high"), at_limit.alias("done"),
        )
    )
    while not state.where(~F.col("done")).isEmpty():
        scaled = F.col("size") / F.col("scale")
        rate = _rate(F.col("multiplier"), scaled, max_repeats)
        words = F.col("size") * F.col("docs")
        sums = sizes.join(state.where(~F.col("done")), "source_no").groupBy("source_no").agg(
            F.sum((words * rate).cast(exact)).cast("double").alias("_words"),
            F.sum(F.when(rate < max_repeats, words * rate * scaled).otherwise(0.0).cast(exact)).cast("double").alias("_slope"),
        )
        gap = F.col("_words") - F.col("target")
        low = F.when(gap < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high"))
        met = (F.abs(gap) <= F.col("target") * tolerance) | (high - low <= F.abs(F.col("multiplier")) * 1e-12)
        # Where few documents respond, a full step would overshoot: steps at most double the distance from 0.
        longest = F.abs(F.col("multiplier")) + 4
        step = F.greatest(-longest, F.least(longest, gap / F.greatest(F.col("_slope"), F.lit(1e-9))))
        newton = F.col("multiplier") - step
        middle = (F.col("_low") + F.col("_high")) / 2
        inside = (newton > F.col("_low")) & (newton < F.col("_high"))
        state = cut_lineage(
            state.join(sums, "source_no", "left")
            .withColumns({"_low": low, "_high": high, "_met": F.col("done") | met})
            .select(
                "source_no", "scale", "target",
                F.when(F.col("_met"), F.col("multiplier")).when(inside, newton).otherwise(middle).alias("multiplier"),
                F.col("_low").alias("low"), F.col("_high").alias("high"), F.col("_met").alias("done"),
            )
        )
    return state.select("source_no", "scale", "multiplier")


def mix_copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document of ``sized(doc_id, source, size)``.

    Returns ``doc_id, size, source_size, target, rate, copies``.
    """
    sized = cut_lineage(sized.select("doc_id", "source", "size"))
    targets = cut_lineage(source_targets(sized, weights, max_repeats))
    numbered = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target"
    )
    sizes = cut_lineage(numbered.groupBy("source_no", "size").agg(F.count(F.lit(1)).alias("docs")))
    solved = solve_multipliers(sizes, targets, max_repeats)
    rate = F.coalesce(_rate(F.col("multiplier"), F.col("size") / F.col("scale"), max_repeats), F.lit(1.0))
    earlier = Window.partitionBy("source_no").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rates = sizes.join(solved, "source_no", "left").withColumn("rate", rate).select(
        "source_no", "size", "rate",
        F.coalesce(F.sum(F.col("docs") * F.col("rate")).over(earlier), F.lit(0.0)).alias("_sum"),
    )
    ranked = with_rank(numbered, ["source_no", "size"], ["doc_id"], "_nth").join(rates, ["source_no", "size"])
    passed = [F.floor(F.col("_sum") + (F.col("_nth") + k) * F.col("rate") + 0.5) for k in (0, 1)]
    return ranked.select(
        "doc_id", "size", "source_size", "target", "rate",
        F.least(passed[1] - passed[0], F.lit(max_repeats)).cast("int").alias("copies"),
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that the mix takes from every stored document."""
    docs = read_table(spark, root, "documents")
    copies = mix_copies(docs.select("doc_id", "source", words_in(F.col("text")).alias("size")))
    return copies.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"
    )
