"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most bytes, written out as JSON, that a side may have to be broadcast by ``broadcast_if_small``.
MOST_BROADCAST_BYTES = 64 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Jobs that
    write tables put them below this folder so every executor can read them back.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
        # Local mode has one machine, so a fresh folder on it is shared by all tasks.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="alphaloom-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder for a job's output table, below the shared folder.

    Tables are kept apart per input folder, so jobs over different data sets never
    read each other's stored model or holdings.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "alphaloom", key, name)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return posixpath.join(shared_dir(spark), "alphaloom-scratch", f"{name}-{uuid.uuid4().hex}")


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its table does not exist yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def broadcast_if_small(df: DataFrame, most_bytes: int = MOST_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is proven small.

    Measures the rows (the side is expected to be a dimension table or an aggregate)
    and returns the broadcast-hinted frame when they are within ``most_bytes``;
    otherwise the frame is returned as is and the planner (with AQE) chooses.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` through a reliable checkpoint in the shared folder.

    Used where a plan is reused many times (model statistics, iterative steps), so a
    lost executor recomputes from the checkpoint instead of the whole lineage.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(posixpath.join(shared_dir(spark), "checkpoints"))
    return df.checkpoint(eager=True)
