"""Streaming and restartable jobs equal their batch results."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pricebandit.operators import context, profile
from pricebandit.plans import feedback_merge, resume
from pricebandit.sources.tables import read_feedback_log, read_holidays
from pricebandit.streaming import feedback_streams as streams
from tests.compare import assert_same_rows


def landing(spark, log, folder):
    """Split the log into files by arrival month, written oldest first."""
    months = sorted({r.m for r in log.select(F.date_format("loaded_at", "yyyy-MM").alias("m")).distinct().collect()})
    for m in months[:6]:
        log.where(F.date_format("loaded_at", "yyyy-MM") == m).coalesce(1).write.parquet(f"{folder}/part-{m}")
    rest = log.where(F.date_format("loaded_at", "yyyy-MM") > months[5])
    rest.coalesce(1).write.parquet(f"{folder}/part-rest")
    return f"{folder}/part-*/*.parquet"


def test_resume_equals_uninterrupted(spark, odd_dir):
    d = odd_dir
    log, hol = read_feedback_log(spark, d), read_holidays(spark, d)
    a, b = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stop = dt.date(2023, 6, 30)
    assert resume.run_batches(spark, log, hol, a, until=stop) == stop
    resume.run_batches(spark, log, hol, a)
    resume.run_batches(spark, log, hol, a)  # a second restart finds nothing to do
    resume.run_batches(spark, log, hol, b)
    assert_same_rows(resume.current_cells(spark, a).collect(), resume.current_cells(spark, b).collect())

    # A run that wrote its cells but stopped before publishing them is never read.
    c = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    resume.run_batches(spark, log, hol, c, until=stop)
    orphan = resume.current_cells(spark, c).withColumn("load_day", F.lit(dt.date(2030, 1, 1)))
    orphan.write.parquet(f"{c}/cells/run=zzz-unpublished")
    resume.run_batches(spark, log, hol, c)
    assert_same_rows(resume.current_cells(spark, c).collect(), resume.current_cells(spark, b).collect())


def test_merge_keeps_history_on_failure(spark, odd_dir):
    d = odd_dir
    log = read_feedback_log(spark, d)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/hist"
    feedback_merge.store_history(spark, root, log.where(F.col("log_id") % 2 == 0))
    before = feedback_merge.read_part(spark, root, "feedback").collect()
    bad = log.withColumn("log_id", F.when(F.col("log_id") > 0, F.raise_error(F.lit("made-up failure for the test"))))
    try:
        feedback_merge.upsert(spark, root, bad)
    except Exception:
        pass
    assert_same_rows(feedback_merge.read_part(spark, root, "feedback").collect(), before)
    feedback_merge.upsert(spark, root, log)
    merged = feedback_merge.read_part(spark, root, "feedback")
    assert merged.count() == log.select("log_id").distinct().count()
    assert merged.groupBy("log_id").count().where("count > 1").count() == 0


def test_hourly_reward_stream_closes_hours_and_matches_batch(spark, odd_dir):
    d = odd_dir
    log = read_feedback_log(spark, d)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pattern = landing(spark, log, f"{base}/in")
    sink, chk = f"{base}/sink", f"{base}/chk"
    streams.run_to_end(streams.start_changelog(streams.hourly_reward(streams.read_log_stream(spark, pattern, 1)), sink, chk))
    got = streams.hourly_reward_view(streams.read_changelog(spark, sink, ["adunit", "event_start"]))
    from pricebandit.functions.reward import usable_rows

    rows = usable_rows(log).where(F.col("hour").between(0, 23)).withColumn("event_start", profile.event_start())
    rows = rows.where(F.col("loaded_at") <= F.col("event_start") + F.make_dt_interval(F.lit(0), F.lit(49)))
    want = rows.groupBy("adunit", "event_start").agg(F.count(F.lit(1)).alias("rows"), F.sum("reward").alias("total_reward"))
    assert_same_rows(got.collect(), want.collect())


def test_stream_dedupe_drops_redeliveries_in_later_files(spark, odd_dir):
    log = read_feedback_log(spark, odd_dir)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = log.where(F.col("loaded_at") < F.lit("2023-01-01").cast("timestamp_ntz"))
    later = log.where(F.col("loaded_at") >= F.lit("2023-01-01").cast("timestamp_ntz"))
    first.coalesce(1).write.parquet(f"{base}/in/part-1")
    later.coalesce(1).write.parquet(f"{base}/in/part-2")
    # Re-deliveries of early observations arrive again in a much later file.
    first.sample(fraction=0.2, seed=3).coalesce(1).write.parquet(f"{base}/in/part-3")
    sink, chk = f"{base}/sink", f"{base}/chk"
    streams.run_to_end(streams.start_append(streams.dedupe(streams.read_log_stream(spark, f"{base}/in/part-*/*.parquet", 1)), sink, chk))
    out = spark.read.parquet(sink)
    assert out.count() == out.select("log_id").distinct().count()
    assert_same_rows(out.collect(), log.distinct().collect())


def test_streams_lose_no_rows_when_files_come_in_any_order(spark, odd_dir):
    log = read_feedback_log(spark, odd_dir)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in (3, 0, 2, 1):
        log.where(F.col("log_id") % 4 == i).coalesce(1).write.parquet(f"{base}/in/part-{i}")
    files = f"{base}/in/part-*/*.parquet"
    streams.run_to_end(streams.start_append(streams.dedupe(streams.read_log_stream(spark, files, 1)), f"{base}/once", f"{base}/c1"))
    assert spark.read.parquet(f"{base}/once").count() == log.select("log_id").distinct().count()
    streams.run_to_end(streams.start_changelog(streams.hourly_reward(streams.read_log_stream(spark, files, 1)), f"{base}/hours", f"{base}/c2"))
    got = streams.read_changelog(spark, f"{base}/hours", ["adunit", "event_start"])
    assert_same_rows(got.select("adunit", "event_start", "rows", "total_reward").collect(), streams.hourly_reward(log).collect())
