"""Session helpers: the shared scratch folder and broadcast rules."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and published models go below it so
    that every executor can read them and a lost executor loses nothing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/pricebandit/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    The result no longer depends on the plan that produced it: a lost executor
    costs re-reading files, not recomputing the upstream stages.  The table is
    computed once, and its file statistics let the planner size later joins.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
