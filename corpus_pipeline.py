"""From raw documents to token ids in five stages.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns token ids.  ``run`` writes every stage to the
shared folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebandit.llm.byte_bpe import ByteBpe
from pricebandit.llm.decontamination import find_leaks
from pricebandit.llm.jaccard_join import jaccard_components
from pricebandit.llm.line_templates import drop_recurring_lines
from pricebandit.llm.queries import read
from pricebandit.llm.toxicity import toxicity_score, train_toxicity
from pricebandit.session import cut_lineage

HAS_WORD = r"[^\x20\x09-\x0D]"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier trained on the labelled ones doesn't call toxic."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id").select("text", "label"))
    return docs.where(toxicity_score(docs, model)("text") < 0.5)


def remove_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring template lines; a document of nothing else goes with them."""
    left = drop_recurring_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(HAS_WORD))
    return left.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates; rows without a doc_id stay."""
    return docs.join(cut_lineage(jaccard_components(docs).where("component_id != doc_id").select("doc_id"), "near_duplicates"), "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that contain a benchmark item."""
    leaks = find_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(cut_lineage(leaks, "leaks"), "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    bpe = ByteBpe(spark)
    encoded = docs.select("doc_id", "text", bpe.encode("text").alias("token_ids"))
    exact = bpe.decode("token_ids") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_template_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
