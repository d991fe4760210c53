"""Dropping lines that many pages of the same site carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmetrics.llm.shares import large_groups


def drop_boilerplate_lines(pages: DataFrame, site: str, text: str = "text", ratio: float = 0.005, least_pages: int = 5) -> DataFrame:
    """``pages`` without lines found on over ``ratio`` of their site's pages.

    ``dropped_lines`` counts the lines taken out of each page. A line counts once a page, without
    the white space around it; blank lines are never dropped. Menus and notices of one section
    stand on few of a large site's pages, so the ratio is low. A line must be on ``least_pages``
    pages, so that small sites keep their texts, and a page made up of such lines alone is a copy
    and stays whole. Repeated rows are pages of their own. Pages without a site keep every line,
    null texts stay null.

    Lines are counted with partial sums before the shuffle. A site has at most (mean lines a page)
    / ``ratio`` lines over the limit, so the list joined to its pages stays short. The pages of
    large sites are dealt to shares for that join, the more pages the more shares.
    """
    line_hash = lambda line: F.xxhash64(F.trim(line))
    lines = F.split(F.col(text), "\n")
    own = pages.select(F.col(site).alias("site"), F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), line_hash)).alias("lines"))
    own = own.where(F.col("site").isNotNull())
    totals = own.groupBy("site").agg(F.count("*").alias("total"))
    counts = own.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("found")).where(F.col("found") >= least_pages)
    common = counts.join(totals, "site").where(F.col("found") > ratio * F.col("total")).groupBy("site").agg(F.collect_list("line").alias("common"))
    large = F.broadcast(large_groups(totals, "total").select("site", "shares"))
    shares = F.coalesce("shares", F.lit(1))
    common = common.join(large, "site", "left").select("site", "common", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    rows = pages.select(F.struct("*").alias("page"), F.col(site).alias("site"), lines.alias("lines"), F.monotonically_increasing_id().alias("row"))
    share = F.when(F.col("site").isNull(), F.hash("row")).otherwise((F.col("row") % shares).cast("int"))
    rows = rows.join(large, "site", "left").withColumn("share", share)
    rows = rows.select("page", "site", "lines", "share").join(common, ["site", "share"], "left")
    kept = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("common", line_hash(x)), F.lit(False)) | (F.trim(x) == ""))
    rows = rows.select("page", "lines", kept.alias("kept"))
    some = F.exists("kept", lambda x: F.trim(x) != "") & (F.size("kept") < F.size("lines"))
    rows = rows.withColumn("cut", F.coalesce(some, F.lit(False)))
    whole = F.col("page")[text]
    new = {text: F.when(F.col("cut"), F.array_join("kept", "\n")).otherwise(whole), "dropped_lines": F.when(F.col("cut"), F.size("lines") - F.size("kept")).otherwise(0)}
    columns = [c for c in pages.columns if c != "dropped_lines"]
    return rows.select(*(new.get(c, F.col("page")[c]).alias(c) for c in columns), new["dropped_lines"].alias("dropped_lines"))
