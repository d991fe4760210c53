"""Teams of staff who host together: connected groups of co-hosting organizers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators.graph import connected_components, star_edges
from slotmetrics.operators.silver import explode_event_pages
from slotmetrics.session import ensure_utc
from slotmetrics.sources.tables import read_table


def event_members(pages: DataFrame) -> DataFrame:
    """(source_file, pos, user_email): every member of every event occurrence."""
    events = explode_event_pages(pages.select("source_file", "collection"))
    return events.select(
        "source_file", "pos", F.explode("event.event_memberships").alias("_member")
    ).select("source_file", "pos", F.col("_member.user_email").alias("user_email"))


def cohost_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each staff email with its team: the least email it is connected to by
    co-hosting any event, and the team's size."""
    ensure_utc(spark)
    members = event_members(read_table(spark, root, "event_pages")).where(F.col("user_email").isNotNull())
    nodes = members.select(F.col("user_email").alias("node")).distinct()
    edges = star_edges(members, ["source_file", "pos"], "user_email")
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("user_email"), F.col("component").alias("group_id"), "group_size"
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect): reachability by recursion, then least email.

COHOST_GROUPS_SQL = """
WITH RECURSIVE
members AS (
  SELECT p.source_file, i AS pos, m.user_email
  FROM (SELECT source_file, collection, unnest(range(coalesce(len(collection), 0))) AS i FROM event_pages) p,
       unnest(p.collection[i + 1].event_memberships) AS t(m)
  WHERE m.user_email IS NOT NULL
),
links AS (
  SELECT DISTINCT a.user_email AS a, b.user_email AS b
  FROM members a JOIN members b ON a.source_file = b.source_file AND a.pos = b.pos
),
reach(node, other) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other
)
SELECT node AS user_email, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach GROUP BY node
"""
