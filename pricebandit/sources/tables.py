"""Declared schemas and readers for the recommender's tables.

Each table lives as ``<data_dir>/<name>.parquet``.  Columns are bound by name
and typed by the declared schema, so a reordered or widened file cannot shift
values between columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEEDBACK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("adunit", T.StringType()),
        T.StructField("upr", T.DoubleType()),
        T.StructField("yield", T.DoubleType()),
        T.StructField("fill_rate", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

AD_REQUESTS_SCHEMA = T.StructType([T.StructField("log_id", T.LongType()), T.StructField("requests", T.LongType())])

SCORING_CONTEXTS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("adunit", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HOLIDAYS_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("holiday", T.StringType())]
)

FEATURE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)

SCHEMAS = {
    "feedback_log": FEEDBACK_LOG_SCHEMA,
    "ad_requests": AD_REQUESTS_SCHEMA,
    "scoring_contexts": SCORING_CONTEXTS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "public_holidays": HOLIDAYS_SCHEMA,
    "feature_codes": FEATURE_CODES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback_log")


def read_ad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_requests")


def read_scoring_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_contexts")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "public_holidays")


def read_feature_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_codes")


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the tables as temporary views named after them, for Spark SQL users."""
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
