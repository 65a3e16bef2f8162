"""Corpus jobs on a folder of tables: each takes (spark, folder) and returns a DataFrame.

``documents`` holds doc_id, text, lang, source and n_chars; ``labels`` the toxicity
labels of some documents; ``benchmark`` the items that a corpus must not contain.
"""

from __future__ import annotations

import os
from hashlib import sha256
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebandit.llm.byte_bpe import ByteBpe
from pricebandit.llm.centroid_clusters import cluster_vectors
from pricebandit.llm.decontamination import find_leaks
from pricebandit.llm.filter_audit import audit_orders, failed_filters
from pricebandit.llm.jaccard_join import jaccard_components
from pricebandit.llm.language_id import identify_language, train_languages
from pricebandit.llm.line_frequency import apply_quality_rules
from pricebandit.llm.line_templates import drop_recurring_lines
from pricebandit.llm.pseudonyms import pseudonymise
from pricebandit.llm.substring_dedup import remove_repeated_passages
from pricebandit.llm.token_store import read_documents, word_bpe, write_tokens
from pricebandit.llm.toxicity import toxicity_score, train_toxicity
from pricebandit.llm.url_filters import judge_urls
from pricebandit.session import fresh_dir

#: The environment variable with the secret key of pseudonyms; without it, every run draws a key of its own.
KEY_VARIABLE = "PSEUDONYM_KEY"
#: Hosts, with their subdomains, and path beginnings whose pages are kept out or let in.
BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out() -> Column:
    """A fifth of all documents, fixed by their id, that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced, and their kinds."""
    replace = pseudonymise(os.environ.get(KEY_VARIABLE) or token_hex())
    return read(spark, folder, "documents").select("doc_id", replace("text").alias("done")).select("doc_id", "done.text", "done.kinds")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document whether it contains benchmark items, and which."""
    docs = read(spark, folder, "documents")
    leaks = find_leaks(docs, read(spark, folder, "benchmark")).groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return docs.select("doc_id").join(leaks, "doc_id", "left").select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to ids and decoded again, as counts and digests."""
    done = read(spark, folder, "documents").select("doc_id", ByteBpe(spark).round_trip("text").alias("done")).select("doc_id", "done.*")
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that aren't held out."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs.where(~held_out()).select("doc_id", "text").join(labels.hint("merge"), "doc_id").select("text", "label"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document, with its source as host."""
    judged = apply_quality_rules(read(spark, folder, "documents").select("doc_id", F.col("source").alias("host"), "text"))
    return judged.drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language and number of language spans, learned from documents that aren't held out."""
    docs = read(spark, folder, "documents")
    model = train_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify_language(docs, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.size("found.spans").alias("n_spans"))


def without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the recurring template lines that an earlier document has."""
    return drop_recurring_lines(read(spark, folder, "documents").select("doc_id", "text"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    left = remove_repeated_passages(read(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return jaccard_components(read(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    path = fresh_dir(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path, word_bpe())
    return read_documents(spark, path)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    failed = failed_filters(read(spark, folder, "documents").select("doc_id", F.col("source").alias("part"), "text"))
    labels = read(spark, folder, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return audit_orders(failed.join(labels, "doc_id", "left"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be kept, judged by its URL."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), BLOCKED_URLS, ALLOWED_URLS).select("page_id", "host", "path", "rule", "verdict")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and distance, with the sums of squared distances of its cluster and of all."""
    assigned, centroids = cluster_vectors(read(spark, folder, "embeddings"))
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    of_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    of_cluster = of_cluster.join(digests, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
