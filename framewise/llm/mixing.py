"""Mix sources to target weights by entropy balancing.

How often each document is taken should differ from once as little as possible,
in relative entropy, while the words taken from each source add up to its
target. The answer tilts the rates exponentially: rate = exp(tilt * size), no
higher than the cap. One tilt for each source solves the convex dual problem,
found by Newton steps that Spark runs for all sources at once over counts of
documents of equal size. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.llm.common import read_table, settle

WEIGHTS = (5, 2, 1)  # of the sources in order, over and over
TOTAL_SHARE = 1.5  # words of the mix for each word of the corpus
MOST_COPIES = 2
STEPS = 60
CLOSE = 1e-6  # a source's words meet its target up to this share
BINS = 4_096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: int) -> DataFrame:
    """source, source_size and target: the total shared by weight, none above `most_copies` times its size.

    What is above goes to the others by weight. A source reaches its cap at the
    level cap / weight, so those with the lowest such level are full first. The
    table has one row for each source, which one task sorts.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))
    filled = every.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = shares.withColumns(
        {
            "total": F.sum("source_size").over(every) * total_share,
            "full_size": F.sum("most").over(filled),
            "open_weight": F.sum("weight").over(every) - F.sum("weight").over(filled),
        }
    )
    # Full, if the total still suffices once every source has risen to this one's level.
    full = F.col("full_size") + F.col("open_weight") * F.col("most") / F.col("weight") <= F.col("total")
    level = (F.first("total").over(every) - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0.0))) / F.sum(
        F.when(~F.col("full"), F.col("weight"))
    ).over(every)
    return ranked.withColumn("full", full).select(
        "source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * level).alias("target")
    )


def same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def solve_tilts(sizes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """source and tilt: the rates exp(tilt * size), at most `most_copies`, add up to each source's target.

    A source that must be taken as often as allowed has an infinite tilt. Each
    step is Newton's for the dual function; where that leaves the interval known
    to hold the answer, the interval is halved instead.
    """
    counts = settle(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    full = F.col("target") >= F.col("source_size") * most_copies * (1 - 1e-12)
    grows = F.col("target") > F.col("source_size")
    # With every size at least 1, the answer lies between 0 and log(target / size), or log(cap).
    state = settle(
        targets.where("source_size > 0").select(
            "source", "target",
            F.when(full, math.inf).otherwise(0.0).alias("tilt"),
            F.when(grows, 0.0).otherwise(F.log(F.col("target") / F.col("source_size"))).alias("low"),
            F.when(grows, math.log(most_copies)).otherwise(0.0).alias("high"),
            full.alias("done"),
        ),
        "tilts",
    )
    for _ in range(STEPS):
        if state.where("not done").isEmpty():
            break
        rate = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(most_copies))))
        free = F.col("tilt") * F.col("size") < math.log(most_copies)
        words = F.col("n") * F.col("size") * rate
        open_ = state.where("not done")
        sums = counts.join(open_, same_source(counts, open_)).groupBy(open_["source"]).agg(
            F.sum(words).alias("taken"), F.sum(F.when(free, words * F.col("size")).otherwise(0.0)).alias("slope")
        )
        missing = F.col("target") - F.col("taken")
        moved = state.join(sums, same_source(state, sums), "left").select(state["*"], "taken", "slope")
        moved = moved.withColumns(
            {
                "low": F.when(missing > 0, F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(missing < 0, F.col("tilt")).otherwise(F.col("high")),
                "newton": F.col("tilt") + F.try_divide(missing, "slope"),
                "met": F.abs(missing) <= F.col("target") * CLOSE,
            }
        )
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        step = F.when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = settle(
            moved.select(
                "source", "target", F.when(F.col("done") | F.col("met"), F.col("tilt")).otherwise(step).alias("tilt"),
                "low", "high", (F.col("done") | F.col("met")).alias("done"),
            ),
            "tilts",
        )
    return state.select("source", "tilt")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: int = MOST_COPIES
) -> DataFrame:
    """doc_id, size, source_size, target and the words that the mix takes of each document, repeats counted.

    `docs` has doc_id, text and source. Size is the number of words; null and
    empty texts have none and give none. Sources in order of code points, null
    last, get the weights in turn. Each document is taken a whole number of
    times, `most_copies` at most. What rates leave as fractions is dealt out by a
    hash of doc_id, in an order that ends where the source's target is met, so
    the words taken miss it by half a document at most. The same rows always give
    the same mix. A source that must grow repeats its longer documents first,
    one that must shrink gives them up first. Repeated rows count each.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = settle(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = settle(source_targets(sizes, weights, total_share, most_copies), "targets")
    tilts = solve_tilts(sizes, targets, most_copies)
    about = settle(targets.join(tilts, same_source(targets, tilts), "left").select(targets["*"], "tilt"), "sources")
    rate = F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(most_copies))))
    # Rounding must not turn the cap into a little less than a whole copy.
    capped = F.when(F.col("tilt") * F.col("size") >= math.log(most_copies), F.lit(float(most_copies))).otherwise(rate)
    draw = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(2**52)) + 0.5) / 2.0**52
    rated = (
        sizes.join(about, same_source(sizes, about))
        .select("doc_id", sizes["source"], "size", "source_size", "target", F.when(F.col("size") > 0, capped).otherwise(0.0).alias("rate"))
        .withColumn("whole", F.floor("rate"))
        .withColumn("turn", F.try_divide(draw, F.col("rate") - F.col("whole")))
        .withColumn("bin", F.floor(F.col("turn") / (1 + F.col("turn")) * BINS))
    )
    # Documents get one more copy in the order of `turn` while the target is not met. Sums
    # by bin tell in which bin that ends, so that only its documents must be put in order.
    bins = rated.groupBy("source", "bin").agg(
        F.sum("size").alias("extra"), F.sum(F.col("size") * F.col("whole")).alias("certain"), F.first("target").alias("target")
    )
    of_source = Window.partitionBy("source")
    so_far = of_source.orderBy(F.asc_nulls_last("bin")).rowsBetween(Window.unboundedPreceding, -1)
    edges = bins.select(
        "source", "bin", "extra",
        (F.col("target") - F.sum("certain").over(of_source)).alias("missing"), F.coalesce(F.sum("extra").over(so_far), F.lit(0)).alias("before"),
    ).where("bin is not null")
    reached = F.col("before") + F.col("extra") >= F.col("missing")
    ends = edges.groupBy(F.col("source").alias("of")).agg(
        F.min(F.when(reached, F.struct("bin", "before"))).alias("end"), F.first("missing").alias("missing")
    )
    ends = settle(ends.select("of", F.col("end.bin").alias("last"), F.col("end.before").alias("before"), "missing"), "last-bins")
    placed = rated.join(ends, rated["source"].eqNullSafe(ends["of"]), "left").drop("of")
    at_end = F.coalesce(F.col("bin") == F.col("last"), F.lit(False))
    one_more = F.col("bin").isNotNull() & (F.col("last").isNull() | (F.col("bin") < F.col("last")))
    in_order = Window.partitionBy("source").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    words_before = F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    clear = placed.where(~at_end).withColumn("more", F.coalesce(one_more, F.lit(False)))
    close = placed.where(at_end).withColumn("more", words_before + F.col("size") / 2 <= F.col("missing"))
    taken = F.col("size") * (F.col("whole") + F.col("more").cast("int"))
    return clear.unionByName(close).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mix_sources(read_table(spark, folder, "documents"))
