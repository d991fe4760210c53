"""Mixing sources, languages and topics to target shares of tokens."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmetrics.llm.shares import large_groups
from slotmetrics.session import cut_lineage


def tempered_shares(docs: DataFrame, column: str, tokens: Column, power: float) -> DataFrame:
    """``value``, ``share``: each value's share of tokens raised to ``power``, so small ones gain."""
    sums = docs.groupBy(F.col(column).alias("value")).agg(F.sum(tokens).alias("tokens")).where("tokens > 0")
    return sums.select("value", F.pow("tokens", F.lit(power)).alias("share"))


def _fit(cells: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Scale ``weight`` so that its sum over each value of ``column`` is the value's target."""
    sums = cells.groupBy(column).agg(F.sum("weight").alias("sum")).where("sum > 0")
    scale = sums.join(target, F.col(column).eqNullSafe(F.col("value"))).select(F.col(column).alias("value"), (F.col("share") / F.col("sum")).alias("scale"))
    fitted = cells.join(scale, F.col(column).eqNullSafe(F.col("value")))
    off = F.greatest("off", F.abs(F.col("scale") - 1))
    return fitted.select(*(c for c in cells.columns if c not in ("weight", "off")), (F.col("weight") * F.col("scale")).alias("weight"), off.alias("off"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, rounds: int = 50) -> DataFrame:
    """Iterative proportional fitting: weights whose sums meet every target share.

    ``cells`` has the columns named in ``targets`` and ``tokens``; ``targets`` gives ``value`` and
    ``share`` of each column, in any unit. Returns the cells with ``weight``, which sums to one.
    Values without a target, or whose target is zero, go. Rounds end when no scale is further than
    ``tolerance`` from one, or after ``rounds`` if the targets contradict each other.
    """
    shares = {}
    for column, target in targets.items():
        known = target.where("share > 0").join(cells.select(F.col(column).alias("known")).distinct(), F.col("value").eqNullSafe(F.col("known")))
        total = known.agg(F.sum("share").alias("total"))
        shares[column] = cut_lineage(known.crossJoin(F.broadcast(total)).select("value", (F.col("share") / F.col("total")).alias("share")))
    fitted = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        fitted = fitted.withColumn("off", F.lit(0.0))
        for column, share in shares.items():
            fitted = _fit(fitted, column, share)
        fitted = cut_lineage(fitted)
        if (fitted.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return fitted.drop("off")


def mix_documents(docs: DataFrame, key: str, tokens: Column, targets: dict[str, DataFrame], seed: int = 0, budget: int | None = None) -> DataFrame:
    """A sample of ``docs`` whose tokens follow the target shares, with ``mix_copy`` and ``mix_probability``.

    ``targets`` maps columns of ``docs`` to target shares (``value``, ``share``). ``budget`` is the
    number of tokens to draw. Each combination of values gets its part of them: where it has fewer,
    its documents come several times, numbered from zero in ``mix_copy``, so that a rare combination
    takes nothing from the others. ``mix_probability`` is the chance that this copy had: one for
    whole copies, the fraction for the last. Without a budget no document repeats, and the
    combination that is shortest of its target limits the size of the whole sample.

    The draw is a hash of ``key`` and ``seed``: the same in every run, and rows with equal keys stay
    or go together. Documents without tokens, or with a value that has no target, go. A null value
    is a value like others. The documents of large combinations are dealt to shares by their number.
    """
    names = list(targets)
    rows = docs.select(F.struct("*").alias("doc"), *(F.col(c).alias(f"by{i}") for i, c in enumerate(names)), tokens.alias("tokens"), F.monotonically_increasing_id().alias("row"))
    by = [f"by{i}" for i in range(len(names))]
    cells = cut_lineage(rows.groupBy(*by).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")))
    large = F.broadcast(large_groups(cells).select(*(F.col(b).alias(f"{b}_large") for b in by), "shares"))
    shares = F.coalesce("shares", F.lit(1))
    in_large = lambda of: reduce(and_, (F.col(f"{b}{of}").eqNullSafe(F.col(f"{b}_large")) for b in by))
    ratio = F.col("weight") / F.col("tokens")
    fitted = rake(cells, dict(zip(by, targets.values()))).select(*(F.col(b).alias(f"{b}_of") for b in by), ratio.alias("ratio"))
    dealt = fitted.join(large, in_large("_of"), "left").select(*fitted.columns, F.explode(F.sequence(F.lit(0), shares - 1)).alias("share_of"))
    rows = rows.join(large, in_large(""), "left").select(*rows.columns, (F.col("row") % shares).cast("int").alias("share"))
    if budget is None:
        copies = F.col("ratio") / F.lit(fitted.agg(F.max("ratio")).first()[0] or 1.0)
    else:
        copies = F.col("ratio") * F.lit(float(budget))
    same = [F.col("share") == F.col("share_of")] + [F.col(b).eqNullSafe(F.col(f"{b}_of")) for b in by]
    chance = F.xxhash64(F.col("doc")[key], F.lit(seed)).bitwiseAND((1 << 53) - 1) / float(1 << 53)
    drawn = rows.where("tokens > 0").join(dealt.withColumn("copies", copies), same).where(chance < F.col("copies"))
    drawn = drawn.select("doc", "copies", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("copies") - chance) - 1)).alias("copy"))
    new = {"mix_copy": F.col("copy"), "mix_probability": F.least(F.lit(1.0), F.col("copies") - F.col("copy"))}
    return drawn.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in new), *(column.alias(c) for c, column in new.items()))
