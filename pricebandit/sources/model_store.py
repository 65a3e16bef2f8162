"""The pricing model as one versioned set of tables.

A model version holds the action vocabulary ``(upr, action_id, rows)``, the
feature vocabulary ``(feature, value, code)``, the table policy and, when
trained, the linear policy's coefficients.  A model that can be corrected later also
keeps the context cells it was fitted on.  Training publishes a version only
after every part is written; recommendation loads the latest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebandit.sources.versioned import last_pointed, latest_version, point, read_version, write_version

PARTS = ("action_vocabulary", "feature_vocabulary", "policy", "coefficients", "context_cells")


def save_model(spark: SparkSession, root: str, **parts: DataFrame) -> str:
    unknown = set(parts) - set(PARTS)
    if unknown:
        raise ValueError(f"unknown model parts: {sorted(unknown)}")
    for required in ("action_vocabulary", "feature_vocabulary", "policy"):
        if required not in parts:
            raise ValueError(f"a model needs its {required}")
    return write_version(spark, root, parts)


def load_model(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    return read_version(spark, root, version)


def serve_model(spark: SparkSession, root: str, version: str) -> None:
    """Make a published version the one that pricing runs use from now on.

    Serving is a pointer apart from the versions: saving a model doesn't move it, and
    the pointers before it stay as a record.
    """
    read_version(spark, root, version)
    point(spark, f"{root}/_serving", version)


def serving_version(spark: SparkSession, root: str) -> str:
    """The version that was last made the serving one."""
    return last_pointed(spark, f"{root}/_serving")


def load_serving_model(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_model(spark, root, serving_version(spark, root))


def model_version(spark: SparkSession, root: str) -> str:
    return latest_version(spark, root)
