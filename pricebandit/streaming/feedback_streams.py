"""Streaming jobs over the feedback log as it arrives.

Sources are ``readStream`` file streams of log files with the declared schema.
Each job writes to a sink below a caller-given folder with its own checkpoint,
so a restart resumes exactly where the last committed micro-batch ended.

* Counts and sums are additive: every micro-batch is summed up by itself and
  its sums go to a partition named by the batch id (rewritten, not duplicated,
  when a batch is replayed).  These partitions are the state of the stream, so
  none is held in the executors' memory.
* Aggregations that aren't additive run in *update* mode into a changelog sink:
  every micro-batch appends the groups it changed, and the current table is the
  latest row per key.
* Deduplicated rows are written the same way; the table of rows passed so far
  tells which ids have been seen.  Quarantined late rows run in append mode into
  a file sink, which is exactly-once.

Lateness is decided per row from its own arrival time (``loaded_at``) against its
event hour, so results do not depend on how rows are cut into micro-batches;
watermarks on the event time only bound how long state is kept.

A micro-batch reaches its writer with every column of the stream, so the jobs name the
columns they need before it starts; the files' other columns are never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from pricebandit.functions.adunit import add_placement
from pricebandit.functions.reward import REQUIRED_COLUMNS, usable_rows
from pricebandit.functions.calendar import add_calendar_features, weekday_of
from pricebandit.operators.context import CONTEXT_COLS
from pricebandit.operators.policy import FEATURES, ips_cells, table_policy
from pricebandit.operators.profile import best_from_slot_cells, event_start, whole_hours_between
from pricebandit.session import cut_lineage
from pricebandit.sources.tables import FEEDBACK_LOG_SCHEMA

LATE_AFTER_HOURS = 48
BATCH_BYTES = 1 << 30


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The log as a stream of files, oldest file first.

    A micro-batch takes ``files_per_batch`` files or, by default, files of ``BATCH_BYTES``
    together.  Each batch has a fixed cost, so a backlog of many small files must not
    take a batch per file.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(FEEDBACK_LOG_SCHEMA).option(*limit).parquet(path)


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(path)
        )

    return write


def start_changelog(agg: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of a changelog (largest ``_batch``).

    A batch has one row per key, so there is nothing to combine before the shuffle.
    """
    values = [c for c in changes.columns if c not in keys and c != "_batch"]
    latest = changes.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("v"))
    return latest.select(*keys, "v.*")


def read_changelog(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Latest row per key of a changelog sink."""
    return latest_rows(spark.read.parquet(sink), keys)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def _start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_sums(stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str) -> StreamingQuery:
    """Write the counts and sums that ``summarise`` makes of each micro-batch."""
    return _start_batches(stream, lambda batch, batch_id: _write_batch_partition(summarise(batch), sink, batch_id), checkpoint)


def total_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The counts and sums of all micro-batches together, one row per key."""
    values = [c for c in sums.columns if c not in keys and c != "_batch"]
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def start_derived(
    stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
    cell_keys: list[str], group_keys: list[str], derive: Callable[[DataFrame], DataFrame], touched_only: bool = True,
) -> StreamingQuery:
    """Record the cells of each micro-batch, then update the table derived from all cells.

    With ``touched_only`` only the groups the batch touched are re-derived from
    their current cells; without, the whole table is re-derived from the cells
    (never from the log).  Both writes replace the batch's own partition,
    so a replayed batch rewrites rather than duplicates.

    ``group_keys`` are among the ``cell_keys``.  Whole tables of cells are shuffled by them
    once, and what ``derive`` groups by these and further columns needs no other shuffle.
    """
    cells_path, table_path = f"{sink}/cells", f"{sink}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(summarise(batch), cells_path, batch_id)
        cells = batch.sparkSession.read.parquet(cells_path)
        if touched_only and batch_id > 0:
            touched = cells.where(F.col("_batch") == batch_id).select(*group_keys).distinct()
            cells = cells.join(touched, group_keys, "left_semi")
        else:
            cells = cells.repartition(*group_keys)
        # The first batch has one row per cell already.
        totals = total_sums(cells, cell_keys) if batch_id > 0 else cells.drop("_batch")
        _write_batch_partition(derive(totals), table_path, batch_id)

    return _start_batches(stream, write, checkpoint)


def start_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Context and price statistics


def context_price_state(stream: DataFrame, holidays: DataFrame) -> DataFrame:
    """Running counts and exact cost sums per context and price."""
    rows = add_calendar_features(usable_rows(stream), holidays)
    return rows.groupBy(*CONTEXT_COLS, "upr").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost_e4").alias("sum_cost_e4")
    )


def context_price_view(state: DataFrame) -> DataFrame:
    """Propensities and mean costs from the running cells."""
    n_context = F.sum("n").over(Window.partitionBy(*CONTEXT_COLS))
    return state.select(
        *CONTEXT_COLS, "upr", "n",
        (F.col("n") / n_context).alias("action_probability"),
        (F.col("sum_cost_e4") / F.col("n") / F.lit(10000.0)).alias("mean_cost"),
    )


# ---------------------------------------------------------------------------
# Hourly reward with a lateness limit, and the quarantine of late rows


def _valid_hour_rows(stream: DataFrame) -> DataFrame:
    rows = usable_rows(stream).where(F.col("hour").between(0, 23))
    return rows.withColumn("event_start", event_start())


def _deadline() -> F.Column:
    return F.col("event_start") + F.make_dt_interval(F.lit(0), F.lit(LATE_AFTER_HOURS + 1))


def hourly_reward(stream: DataFrame) -> DataFrame:
    """Reward per ad unit and event hour from rows that arrived in time.

    A row counts when ``loaded_at <= event_start + 49 hours`` (48 hours after its
    hour ends).  That rule looks at the row alone, so files may come in any order;
    there is no watermark that could drop a valid row.  State is one row per ad unit
    and hour.
    """
    rows = _valid_hour_rows(stream).where(F.col("loaded_at") <= _deadline())
    return rows.groupBy("adunit", "event_start").agg(F.count(F.lit(1)).alias("rows"), F.sum("reward").alias("total_reward"))


def hourly_reward_view(state: DataFrame) -> DataFrame:
    return state.groupBy("adunit", "event_start").agg(
        F.sum("rows").alias("rows"), F.sum("total_reward").alias("total_reward")
    )


def late_rows(stream: DataFrame) -> DataFrame:
    """Rows that arrived after their event hour closed, with their lateness."""
    rows = _valid_hour_rows(stream).where(F.col("loaded_at") > _deadline())
    event_end = F.col("event_start") + F.make_dt_interval(F.lit(0), F.lit(1))
    return rows.select(
        "log_id", "adunit", "date", "hour", "loaded_at",
        whole_hours_between(event_end, F.col("loaded_at")).alias("lateness_hours"),
    )


# ---------------------------------------------------------------------------
# Deduplication of re-deliveries


def dedupe(stream: DataFrame) -> DataFrame:
    """Each ``log_id`` once, however far apart and in whatever order its copies arrive.

    State keeps every id seen; a watermark would bound it, but drop valid rows of files
    that come late.
    """
    return stream.dropDuplicates(["log_id"])


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Pass each ``log_id`` once into ``sink``, which itself tells the ids passed before."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = dedupe(batch)
        if batch_id > 0:
            # A replayed batch must not take its own earlier rows for copies.
            schema = StructType([*FEEDBACK_LOG_SCHEMA, StructField("_batch", LongType())])
            passed = batch.sparkSession.read.schema(schema).parquet(sink).where(F.col("_batch") < batch_id)
            rows = rows.join(passed.select("log_id"), "log_id", "left_anti")
        _write_batch_partition(rows, sink, batch_id)

    return _start_batches(stream, write, checkpoint)


def read_deduped(spark: SparkSession, sink: str) -> DataFrame:
    """The rows that ``start_dedupe`` passed."""
    return spark.read.schema(FEEDBACK_LOG_SCHEMA).parquet(sink).select(*FEEDBACK_LOG_SCHEMA.names)


# ---------------------------------------------------------------------------
# Best price per slot


def slot_price_state(stream: DataFrame) -> DataFrame:
    rows = usable_rows(stream).withColumn("day", weekday_of(F.col("date")))
    return rows.groupBy("adunit", "day", "hour", "upr").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cost_e4").alias("sum_cost_e4"),
        F.sum("reward").alias("sum_reward"),
    )


def slot_schedule_view(state: DataFrame) -> DataFrame:
    return best_from_slot_cells(state)


# ---------------------------------------------------------------------------
# Online policy


PLACED_CONTEXT_COLS = [*CONTEXT_COLS, "page_type", "ad_position"]


def placed_context_state(stream: DataFrame, holidays: DataFrame) -> DataFrame:
    """The cells of ``context_price_state`` with placement columns, null where the path doesn't parse.

    These cells are left out only once they are written down: a filter here would move
    ahead of the counting and parse the path of every log row.
    """
    return add_placement(context_price_state(stream, holidays))


def policy_from_state(state: DataFrame) -> DataFrame:
    """The table policy derived from the streamed context cells with their placement.

    Each micro-batch only adds counts and cost sums to the cells it touches; the
    policy is re-derived from the cells (bounded by contexts times prices), so
    the log is never re-read.
    """
    placed = state.where(F.col("page_type").isNotNull() & F.col("ad_position").isNotNull())
    cells = placed.select(
        *PLACED_CONTEXT_COLS, "upr",
        F.col("n").alias("n_price"),
        "sum_cost_e4",
        # The placement follows from the ad unit; named here, it lets cells shuffled by feature stay where they are.
        F.sum("n").over(Window.partitionBy(*PLACED_CONTEXT_COLS)).alias("n_context"),
    )
    # Both the choices and the fallback need the price cells: written down, they are made once.
    priced = cut_lineage(ips_cells(cells, FEATURES), "online_policy_cells")
    return table_policy(priced, FEATURES).select(*FEATURES, "upr", "est_cost", "weight")


SLOT_KEYS = ["adunit", "day", "hour"]


def start_slot_schedule(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the best price per slot, re-deriving only the slots each batch touched."""
    return start_derived(
        stream.select(*REQUIRED_COLUMNS), slot_price_state, sink, checkpoint, [*SLOT_KEYS, "upr"], SLOT_KEYS, best_from_slot_cells
    )


def read_slot_schedule(spark: SparkSession, sink: str) -> DataFrame:
    return read_changelog(spark, f"{sink}/table", SLOT_KEYS)


def start_online_policy(stream: DataFrame, holidays: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Republish the table policy after each batch from the streamed context cells."""
    return start_derived(
        stream.select(*REQUIRED_COLUMNS), lambda batch: placed_context_state(batch, holidays), sink, checkpoint,
        [*PLACED_CONTEXT_COLS, "upr"], FEATURES, policy_from_state, touched_only=False,
    )


def read_online_policy(spark: SparkSession, sink: str) -> DataFrame:
    """The policy published by the newest batch."""
    table = spark.read.parquet(f"{sink}/table")
    newest = table.agg(F.max("_batch").alias("_batch"))
    return table.join(newest, "_batch", "left_semi").drop("_batch")


def start_context_stats(stream: DataFrame, holidays: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep counts, propensities and mean costs current for every context a batch touched."""
    return start_derived(
        stream.select(*REQUIRED_COLUMNS), lambda batch: context_price_state(batch, holidays), sink, checkpoint,
        [*CONTEXT_COLS, "upr"], CONTEXT_COLS, context_price_view,
    )


def read_context_stats(spark: SparkSession, sink: str) -> DataFrame:
    return read_changelog(spark, f"{sink}/table", [*CONTEXT_COLS, "upr"])
