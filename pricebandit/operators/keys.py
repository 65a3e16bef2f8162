"""Join and ordering helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebandit.session import cut_lineage


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("inner", "left", "left_outer"):
        return out.drop(*[f"_r_{k}" for k in keys])
    return out


def dense_positions(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """Number the rows 1..N in the order of ``order_cols`` without a single-task window.

    Rows are range-partitioned on the order, materialised so that every later
    read sees the same partitions, numbered inside each partition, and shifted by
    the row counts of the partitions before them (a table with one row per
    partition).
    """
    ranged = df.repartitionByRange(*order_cols).withColumn("_pid", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: a bounded table, broadcast to every task.
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_pid", "_local", "_offset"
    )


def with_total(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add the grand total of ``col`` to every row.

    The total is a one-row aggregate joined on a constant key and broadcast, so
    no window gathers the rows into a single task.
    """
    total = df.agg(F.sum(col).alias(name)).withColumn("_tk", F.lit(0))
    return df.withColumn("_tk", F.lit(0)).join(F.broadcast(total), "_tk").drop("_tk")


def number_rows(
    df: DataFrame, order_cols: list[str], name: str, group_cols: list[str] | None = None, start: int = 0
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order, restarting per group.

    Built on :func:`dense_positions`, so neither a large group nor the whole
    table is gathered into one task: each row's number is its global position
    minus the first position of its group.
    """
    group_cols = group_cols or []
    ordered = dense_positions(df, [F.col(c) for c in [*group_cols, *order_cols]], "_pos")
    if group_cols:
        firsts = ordered.groupBy(*group_cols).agg(F.min("_pos").alias("_first"))
        ordered = ordered.join(firsts, group_cols)
    else:
        ordered = ordered.withColumn("_first", F.lit(1))
    return ordered.withColumn(name, (F.col("_pos") - F.col("_first") + start).cast("int")).drop("_pos", "_first")
