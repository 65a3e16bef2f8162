"""Versioned tables and models in a shared folder.

A version is written completely into its own folder and only then *published*
by writing a small manifest under ``<root>/_published``.  Readers load the latest
published version, so a half-written version is never read and a failed write
leaves the previous version in place.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType(
    [T.StructField("parts", T.ArrayType(T.StringType())), T.StructField("published_at", T.StringType())]
)


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}_{uuid.uuid4().hex[:8]}"


def write_version(spark: SparkSession, root: str, parts: dict[str, DataFrame], version: str | None = None) -> str:
    """Write every part, then publish the version; returns the version id."""
    version = version or new_version()
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{root}/versions/{version}/{name}")
    stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
    manifest = spark.createDataFrame([(sorted(parts), stamp)], _MANIFEST)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/_published/version={version}")
    return version


def latest_version(spark: SparkSession, root: str) -> str:
    published = spark.read.parquet(f"{root}/_published")
    row = published.agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"no published version under {root}")
    return row["v"]


def read_part(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    version = version or latest_version(spark, root)
    return spark.read.parquet(f"{root}/versions/{version}/{name}")


def point(spark: SparkSession, pointers: str, version: str) -> None:
    """Record ``version`` as the newest pointer below the folder ``pointers``."""
    spark.createDataFrame([(version,)], "target string").coalesce(1).write.mode("errorifexists").parquet(f"{pointers}/pointer={new_version()}")


def last_pointed(spark: SparkSession, pointers: str) -> str:
    """The version of the newest pointer; an error if there is none."""
    return spark.read.parquet(pointers).agg(F.max_by("target", "pointer")).first()[0]


def read_version(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    version = version or latest_version(spark, root)
    manifest = spark.read.parquet(f"{root}/_published").where(F.col("version") == version).first()
    if manifest is None:
        raise FileNotFoundError(f"version {version} is not published under {root}")
    return {name: spark.read.parquet(f"{root}/versions/{version}/{name}") for name in manifest["parts"]}
