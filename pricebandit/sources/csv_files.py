"""CSV export files on any Hadoop-compatible path, read into numbered lines.

Spark's CSV reader binds columns by position once a schema is known, which
silently swaps values between files whose headers differ in order.  Export
files are therefore read as text and turned into ``(file_name, line_no, line)``
rows, the shape :mod:`pricebandit.sources.csv_lines` parses by header name.

Many tasks share a large file.  Each knows only how many lines it has read itself,
so lines are counted per piece of a file, and a line's number is its place in the
piece plus the lines of the pieces before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebandit.session import cut_lineage
from pricebandit.sources import csv_lines


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files at ``path``, folders included, as (file_name, line_no, line).

    Lines end with a line feed; a carriage return before it stays.  ``file_name`` is the
    file's path below the folder that all files share, so files of the same name differ.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    # Written down once: the numbers below hold only for one way of cutting the files.
    pieces = cut_lineage(
        text.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("begin"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line"),
        ),
        "export_lines",
    )
    counts = pieces.groupBy("file", "begin").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select("file", "begin", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    bounds = counts.agg(F.min("file").alias("low"), F.max("file").alias("high")).first()
    shared = _shared_folder(bounds["low"], bounds["high"])
    return pieces.join(shifts, ["file", "begin"]).select(
        F.substring("file", len(shared) + 1, 1 << 16).alias("file_name"), (F.col("id") + F.col("shift")).alias("line_no"), "line"
    )


def _shared_folder(low: str | None, high: str | None) -> str:
    """The folder, with its slash, that the first and the last path in order have in common."""
    if low is None or high is None:
        return ""
    same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), len(low))
    return low[: low.rfind("/", 0, same) + 1]


def load_feedback_csv_files(spark: SparkSession, path: str, out_dir: str) -> tuple[str, str]:
    """Parse CSV export files by header name; write accepted and quarantined lines."""
    return csv_lines.load_export(read_export_lines(spark, path), out_dir)
