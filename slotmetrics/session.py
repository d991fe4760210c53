"""Session settings and shared working folders.

Every job in this package reads and writes time as UTC instants, so jobs pin the
session time zone.  Jobs that must persist intermediate or final tables write them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``); a fresh,
uniquely named folder is taken for every run so that no run ever touches the output
of another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Interpret and render all timestamps as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Count JSON objects that name a key twice as valid, as most parsers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch tables.

    Read from the session.  Only a local session without the setting gets a folder
    of its own (as in tests); a cluster session without it is a configuration error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="slotmetrics-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/slotmetrics/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs so that each iteration's plan does not grow with the number
    of iterations; the data survives the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
