"""Daily accumulation of context cells that survives a stop and restart.

The log is processed in batches by calendar day of ``loaded_at``, in day order.
A run takes every batch after the last committed day (up to an optional stop
day), computes each day's cells (count, exact cost sum and latest arrival per
context and price) and commits them in two steps:

1. the run's daily cells are written into a folder of their own;
2. the run's days are recorded in the progress table, which publishes them.

Readers and restarts see only published runs.  A restart resumes after the last
committed day, so no batch is read twice; a run that stopped between the steps
left an unpublished folder that nothing reads, and its days are processed again
by the next run, so none is skipped or counted twice.  The current state is the
sum of the published daily cells.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pricebandit.operators.context import CONTEXT_COLS, usable_with_context
from pricebandit.sources.versioned import new_version

_PROGRESS = T.StructType(
    [T.StructField("load_day", T.DateType()), T.StructField("run", T.StringType())]
)


def _progress(spark: SparkSession, state_root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_PROGRESS).parquet(f"{state_root}/progress")
    except AnalysisException:
        return None


def last_committed_day(spark: SparkSession, state_root: str) -> _dt.date | None:
    progress = _progress(spark, state_root)
    if progress is None:
        return None
    return progress.agg(F.max("load_day").alias("d")).first()["d"]


def run_batches(
    spark: SparkSession,
    log: DataFrame,
    holidays: DataFrame,
    state_root: str,
    until: _dt.date | None = None,
) -> _dt.date | None:
    """Process and commit every daily batch after the last committed one, up to ``until``.

    Returns the last committed day afterwards.
    """
    after = last_committed_day(spark, state_root)
    load_day = F.to_date("loaded_at")
    todo = log.withColumn("load_day", load_day)
    if after is not None:
        todo = todo.where(F.col("load_day") > F.lit(after))
    if until is not None:
        todo = todo.where(F.col("load_day") <= F.lit(until))
    rows = usable_with_context(todo, holidays)
    cells = rows.groupBy("load_day", *CONTEXT_COLS, "upr").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cost_e4").alias("sum_cost_e4"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    run = new_version()
    cells.write.mode("errorifexists").parquet(f"{state_root}/cells/run={run}")
    days = todo.select("load_day").where(F.col("load_day").isNotNull()).distinct()
    days.withColumn("run", F.lit(run)).write.mode("errorifexists").parquet(f"{state_root}/progress/run={run}")
    return last_committed_day(spark, state_root)


def current_cells(spark: SparkSession, state_root: str) -> DataFrame:
    """The accumulated state: one row per context and price, over published runs."""
    published = _progress(spark, state_root)
    cells = spark.read.parquet(f"{state_root}/cells")
    if published is None:
        cells = cells.where(F.lit(False))
    else:
        cells = cells.join(published.select("run").distinct(), "run", "left_semi")
    return cells.groupBy(*CONTEXT_COLS, "upr").agg(
        F.sum("n").alias("n"),
        F.sum("sum_cost_e4").alias("sum_cost_e4"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
