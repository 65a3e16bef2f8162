"""A clean log to train on: each observation once, delivery noise removed, impossible rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebandit.functions.adunit import trimmed
from pricebandit.functions.calendar import weekday_of
from pricebandit.functions.reward import distinct_observations, is_usable, rounded


def repair_log(log: DataFrame) -> DataFrame:
    """One row per observation, with ``repaired`` and ``reason`` added.

    The ad unit loses white space at its ends, the price is rounded to four decimals, and
    the weekday follows from the date.  ``repaired`` tells whether that changed a value,
    ``reason`` why the repaired row can't be trained on; it is null for rows that can.
    """
    repairs = {"adunit": trimmed(F.col("adunit")), "upr": rounded(F.col("upr")), "day": weekday_of(F.col("date")).cast("int")}
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(value) for c, value in repairs.items()])
    out = distinct_observations(log).withColumns({**repairs, "repaired": changed})
    reason = (
        F.when(~is_usable() | (F.col("adunit") == ""), "missing_value")
        .when(~F.col("hour").between(0, 23), "hour_out_of_range")
        .when(F.col("yield") < 0, "negative_yield")
        .when(~F.col("fill_rate").between(0, 1), "fill_rate_out_of_range")
    )
    return out.withColumn("reason", reason)


def write_repaired(log: DataFrame, path: str) -> None:
    """Write the repaired log below ``path``, rows fit for training and quarantined ones apart, in one pass."""
    repair_log(log).withColumn("fit", F.col("reason").isNull()).write.mode("errorifexists").partitionBy("fit").parquet(path)


def read_repaired(spark: SparkSession, path: str, log: DataFrame, fit: bool | None = None) -> DataFrame:
    """A written log: the rows fit for training, the quarantined ones, or by default both.

    Only the files of the rows asked for are read.  ``log`` is any log with the same
    columns; its schema also serves where no row was written.
    """
    columns = repair_log(log).schema
    rows = spark.read.schema(columns.add("fit", "boolean")).parquet(path)
    return (rows if fit is None else rows.where(F.col("fit") == fit)).drop("fit")
