"""Model constants and session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Damping factor: the single-precision float 0.85 widened to a double. The rank
# floor 1 - DAMPING = 0.1499999761581421 is exact in double arithmetic.
DAMPING = 0.8500000238418579
# A page is reported when its N-scaled rank is at least this value.
MIN_RANK = 5.0
# Number of synchronous rank rounds in a full run.
ROUNDS = 8
# Rounds whose important pages a full run reports.
SNAPSHOTS = (1, 8)
# Every page starts a run with this N-scaled rank.
INITIAL_RANK = 1.0
# Rows of a large table that one task sorts or groups at once. A task of link rows removes
# copies, joins and counts in one go, and each of these steps holds its rows in memory.
ROWS_PER_TASK = 250_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch data.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    Jobs never fall back to a machine-local folder: on a cluster every executor
    must see the same path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one job's files."""
    return f"{checkpoint_root(spark)}/linkgraph-jobs/{name}-{uuid.uuid4().hex}"


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the checkpoint folder and return it as read from there.

    Unlike a cached or aggregated table it carries no partitioning of its own,
    so a join with it exchanges both sides and can split a hot key.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to co-partition persisted graph tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(table: DataFrame) -> int:
    """The session's shuffle width, or more where a task would get over ``ROWS_PER_TASK`` rows of the table."""
    return max(shuffle_partitions(table.sparkSession), -(-table.count() // ROWS_PER_TASK))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` under the checkpoint folder and return a DataFrame reading it back.

    The rows are cached while the checkpoint is written, so they are computed
    once rather than once for the count and again for the write.
    """
    enable_checkpoints(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved
