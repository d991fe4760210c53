"""Per-group quantiles: sketch-based estimates and an exact median.

The exact median never sorts a whole group in one task.  It narrows a value
range per group by histogram rounds: each round counts the group's values in
equal-width bins of its current range (a map-side combined aggregation, so a
group holding a third of all rows is reduced before the shuffle) and keeps the
bins holding the two middle ranks, tightened to the values actually present.
Only when a group's range holds few enough rows are those rows ranked; a range
holding a single value is the answer however many rows share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmetrics.session import cut_lineage

SKETCH_ACCURACY = 10_000

# Bins per histogram round, and the most rows of one group that are ranked in one task.
HISTOGRAM_BINS = 1024
RANK_LIMIT = 100_000


def approx_quantiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float], count_as: str
) -> DataFrame:
    """Count and estimated quantiles of ``value`` per ``group``.

    With accuracy 10,000 the rank error of each estimate is at most n / 10,000.
    """
    probs = list(quantiles.values())
    est = F.percentile_approx(F.col(value).cast("double"), probs, SKETCH_ACCURACY)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias(count_as), est.alias("_q")
    )
    return agg.select(
        group,
        count_as,
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(quantiles)],
    )


def _bin_of(bins: int) -> F.Column:
    """Equal-width bin of ``_v`` within the finite range [_lo, _hi] (``_lo < _hi``).

    The width is halved first when ``_hi - _lo`` overflows; either way the bin is
    monotonic in the value, ``_lo`` lands in bin 0 and ``_hi`` in the last bin.
    """
    v, lo, hi = F.col("_v"), F.col("_lo"), F.col("_hi")
    overflows = (hi - lo) == F.lit(float("inf"))
    frac = F.when(overflows, (v * 0.5 - lo * 0.5) / (hi * 0.5 - lo * 0.5)).otherwise((v - lo) / (hi - lo))
    return F.least(F.floor(frac * bins), F.lit(bins - 1)).cast("int")


def _narrow(rows: DataFrame, ranges: DataFrame, bins: int) -> DataFrame:
    """One histogram round for the open groups of ``ranges``.

    When both middle ranks fall in one bin, the range shrinks to the values of
    that bin.  When they fall in two bins, the lower rank is the last value of the
    lower bin and the upper rank the first value of the upper bin, so the median
    is known.
    """
    bounds = ranges.select("_g", "_lo", "_hi")
    hist = (
        rows.join(bounds, "_g")
        .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy("_g", _bin_of(bins).alias("_bin"))
        .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
    )
    upto = Window.partitionBy("_g").orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_before", F.col("_cum") - F.col("_c"))
    r1 = F.col("_k1") - F.col("_below")
    r2 = F.col("_k2") - F.col("_below")
    holds1 = (F.col("_before") < r1) & (F.col("_cum") >= r1)
    holds2 = (F.col("_before") < r2) & (F.col("_cum") >= r2)
    targets = ranges.select("_g", "_k1", "_k2", "_below")
    found = cumulative.join(targets, "_g").groupBy("_g", "_k1", "_k2", "_below").agg(
        F.max(F.when(holds1, F.col("_bin"))).alias("_bin1"),
        F.max(F.when(holds2, F.col("_bin"))).alias("_bin2"),
        F.max(F.when(holds1, F.col("_bmin"))).alias("_min1"),
        F.max(F.when(holds1, F.col("_bmax"))).alias("_max1"),
        F.max(F.when(holds2, F.col("_bmin"))).alias("_min2"),
        F.max(F.when(holds2, F.col("_bmax"))).alias("_max2"),
        F.max(F.when(holds1, F.col("_before"))).alias("_skip"),
        F.max(F.when(holds2, F.col("_cum"))).alias("_last"),
    )
    split = F.col("_bin1") != F.col("_bin2")
    return found.select(
        "_g",
        "_k1",
        "_k2",
        (F.col("_below") + F.col("_skip")).alias("_below"),
        F.col("_min1").alias("_lo"),
        F.col("_max2").alias("_hi"),
        (F.col("_last") - F.col("_skip")).alias("_cnt"),
        F.when(split, (F.col("_max1") + F.col("_min2")) / 2).alias("_median"),
    )


def _value_at_rank(k: F.Column) -> F.Column:
    """The k-th smallest value when k is not inside the finite values, or is the
    first or last of them (values sort as -inf, finite, +inf, NaN)."""
    neg, fin, pos = F.col("_neg"), F.col("_fin"), F.col("_pos")
    return (
        F.when(k <= neg, F.lit(float("-inf")))
        .when((k == neg + 1) & (fin > 0), F.col("_lo"))
        .when(k <= neg + fin, F.col("_hi"))
        .when(k <= neg + fin + pos, F.lit(float("inf")))
        .otherwise(F.lit(float("nan")))
    )


def exact_median(
    df: DataFrame, group: str, value: str, bins: int = HISTOGRAM_BINS, rank_limit: int = RANK_LIMIT
) -> DataFrame:
    """(group, median) with the true median of non-NULL ``value`` per group: the
    middle value, or the mean of the two middle values for an even count.

    Values order as in Spark: -inf, finite values, +inf, then NaN.  Each round
    scans the group values once and shrinks every open range to at most one of
    ``bins`` bins; the number of rounds grows with the logarithm of the spread
    of values, typically two or three.  NULL groups are a group.
    """
    rows = cut_lineage(
        df.where(F.col(value).isNotNull()).select(
            F.struct(F.col(group).alias("k")).alias("_g"), F.col(value).cast("double").alias("_v")
        )
    )
    v = F.col("_v")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    stats = rows.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(v == F.lit(float("-inf"))).alias("_neg"),
        F.count_if(v == F.lit(float("inf"))).alias("_pos"),
        F.count_if(finite).alias("_fin"),
        F.min(F.when(finite, v)).alias("_lo"),
        F.max(F.when(finite, v)).alias("_hi"),
    ).select(
        "*",
        F.floor((F.col("_n") + 1) / 2).cast("bigint").alias("_k1"),
        F.ceil((F.col("_n") + 1) / 2).cast("bigint").alias("_k2"),
    )
    # A middle rank among the finite values but not at their ends needs the search.
    neg, fin = F.col("_neg"), F.col("_fin")

    def at_known_rank(k: F.Column) -> F.Column:
        return (k <= neg) | (k > neg + fin) | (k == neg + 1) | (k == neg + fin)

    known = at_known_rank(F.col("_k1")) & at_known_rank(F.col("_k2"))
    known_median = (_value_at_rank(F.col("_k1")) + _value_at_rank(F.col("_k2"))) / 2
    ranges = cut_lineage(
        stats.select(
            "_g",
            "_k1",
            "_k2",
            F.col("_neg").alias("_below"),
            "_lo",
            "_hi",
            F.col("_fin").alias("_cnt"),
            F.when(known, known_median).alias("_median"),
        )
    )
    is_open = F.col("_median").isNull() & (F.col("_cnt") > rank_limit) & (F.col("_lo") < F.col("_hi"))
    while ranges.where(is_open).limit(1).count() > 0:
        narrowed = _narrow(rows, ranges.where(is_open), bins)
        ranges = cut_lineage(ranges.where(~is_open).unionByName(narrowed))
    # Known medians and single-value ranges answer directly; the others hold at most rank_limit rows.
    direct = ranges.where(F.col("_median").isNotNull() | (F.col("_lo") == F.col("_hi"))).select(
        "_g", F.coalesce("_median", "_lo").alias("median")
    )
    open_ranges = ranges.where(F.col("_median").isNull() & (F.col("_lo") < F.col("_hi")))
    to_rank = open_ranges.select("_g", "_lo", "_hi", "_k1", "_k2", "_below")
    candidates = rows.join(to_rank, "_g").where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    ranked = candidates.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_g").orderBy("_v")) + F.col("_below")
    )
    middle = ranked.where((F.col("_r") == F.col("_k1")) | (F.col("_r") == F.col("_k2")))
    ranked_medians = middle.groupBy("_g").agg(F.avg("_v").alias("median"))
    return direct.unionByName(ranked_medians).select(F.col("_g.k").alias(group), "median")
