"""Session settings and the shared work folder.

Intermediate tables (stream stores, exports made by the example jobs) go under
the folder the cluster names in ``spark.checkpoint.dir``: a shared, fault
tolerant location, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/regimelens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write a reused intermediate result to the checkpoint folder and read it from there.

    Cuts the lineage so that later stages which use the result several times
    scan it instead of recomputing it, and a lost executor does not trigger a
    recomputation from the raw tables.
    """
    return df.checkpoint(eager=True)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a reused intermediate result to ``path`` and read it from there; unlike a checkpoint, it is worked out once."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
