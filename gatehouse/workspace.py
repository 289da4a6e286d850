"""Where jobs keep the tables they write.

A cluster names one shared folder in ``spark.checkpoint.dir``; every job run
writes below it, in a folder of its own, so runs never collide and nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return root.rstrip("/")


class Workspace:
    """A run folder below the shared root, holding the tables of one job run."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        if path is None:
            path = f"{shared_root(spark)}/gatehouse/run-{uuid.uuid4().hex}"
        self.path = path.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"

    def child(self, name: str) -> "Workspace":
        return Workspace(self.spark, self.table(name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the cluster's checkpoint folder."""
    return df.checkpoint(eager=True)
