"""Reading the raw tables and writing result tables.

Raw tables are Parquet files named after the table inside one folder; the folder is
always an argument.  Readers only declare the source: Catalyst prunes the columns a
job does not use and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "event_type_map",
    "spend_reports",
    "event_listing",
    "event_details",
    "event_pages",
    "webhook_deliveries",
    "webhook_requests",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_catalog_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """A table registered in the session catalog, by name."""
    return spark.table(table if database is None else f"`{database}`.`{table}`")


def scan_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Earlier output at ``path``, or None when nothing has been written there yet.

    Only a missing path counts as a first run; any other problem (such as a
    corrupt or unreadable table) propagates.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a whole table."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned_fact(df: DataFrame, path: str, by: str, mode: str = "overwrite") -> None:
    """Store a table partitioned by a date column.

    Rows are rebalanced by the partition column first so that each task writes
    few partition folders and each folder receives few files; adaptive execution
    splits a date that holds a large share of the rows across several tasks.
    """
    (
        df.hint("rebalance", by)
        .write.mode(mode)
        .partitionBy(by)
        .parquet(path)
    )
