"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tiffinhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so it can be reused without recomputation."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet and read it back.

    Use this in loops instead of `checkpoint`, which retains the original plan's size estimate. That estimate
    grows without bound over repeated joins, whereas reading from files gives the planner the actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "spill")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
