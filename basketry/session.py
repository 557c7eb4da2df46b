"""Session-level helpers: shared working folders, lineage cuts, size checks.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path, so that every
executor sees them and they survive the loss of an executor.  Only when the
session has no checkpoint folder at all (a local run or a test) is a fresh
local one created and registered with the session; a cluster without one is an
error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast.  Every caller
# checks the actual row count (or a proven upper bound) against this value
# before hinting a broadcast; above it, the plan keeps a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the driver and all executors share"
            )
        configured = tempfile.mkdtemp(prefix="basketry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    own = f"{root}/basketry-{uuid.uuid4().hex[:12]}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(own)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    # The folder is this session's own: it goes when the session's JVM ends.
    file_system.deleteOnExit(hadoop_path)
    return f"{own}/{name}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Unlike a checkpoint this runs the plan a single time without caching it,
    and it keeps column pruning for the readers.  A lost executor costs
    nothing that has been written.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared folder.

    Iterative jobs call this once per round so that a lost executor only
    recomputes work since the last round, and plans stay short.
    """
    checkpoint_root(df.sparkSession)
    # Persist first: writing a reliable checkpoint would otherwise run the
    # plan a second time.  Once written, reads come from the checkpoint files.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed = cached.checkpoint(eager=True)
    cached.unpersist()
    return checkpointed


# Iterative jobs persist each round and write a reliable checkpoint every
# this many rounds (and at the end), so a lost executor recomputes at most
# this many rounds.
CHECKPOINT_EVERY = 3


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Persist ``df`` (memory, spilling to disk) and count it in one job."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.count()


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer
    partitions than that (a single small file read as one task).  Inputs of
    many files already have enough partitions and are left untouched."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def maybe_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when ``rows`` (a checked count or bound) is small."""
    return F.broadcast(df) if rows <= limit else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``, spread over the cores."""
    return spread(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))
