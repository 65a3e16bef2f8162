"""Data-quality checks and descriptive reports over the feedback log.

Every report is one aggregation pass (two where a distinct count is needed);
ad-unit level reports aggregate per ad unit first, so the placement parse and
any second-level grouping run on one row per ad unit instead of one per log row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebandit.functions.adunit import add_placement, parse_adunit_cols, tree_path
from pricebandit.functions.calendar import weekday_of
from pricebandit.functions.reward import is_usable, usable_rows
from pricebandit.operators.context import CONTEXT_COLS, context_cells, usable_with_context
from pricebandit.operators.keys import dense_positions, with_total

NAN_AS_NULL = ("upr", "yield", "fill_rate")

# Characters removed when text is trimmed of white space.
WHITE_SPACE = " \t\n\r\f\u000b"


def null_counts(log: DataFrame) -> DataFrame:
    """Per column, in table order: nulls (NaN counts for the metrics), rows, share."""
    counts = []
    for c in log.columns:
        missing = F.col(c).isNull()
        if c in NAN_AS_NULL:
            missing = missing | F.isnan(F.col(c))
        counts.append(F.count_if(missing).alias(c))
    one = log.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in log.columns]
    )
    return one.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        "column_name", "nulls", "rows", (F.col("nulls") / F.col("rows")).alias("share")
    )


def quality_report(log: DataFrame) -> DataFrame:
    """Failing-row counts per check, from one scan plus a distinct count of row ids.

    Rows with equal ``log_id`` are identical copies, so repeated rows are the
    rows beyond the first per ``log_id``.
    """
    _, page_type, _ = parse_adunit_cols(F.col("adunit"))
    metric_bad = F.col("yield").isNull() | F.isnan("yield") | F.col("fill_rate").isNull() | F.isnan("fill_rate")
    checks = {
        "null_or_nan_metric": metric_bad,
        "negative_yield": F.col("yield") < 0,
        "fill_rate_out_of_range": (F.col("fill_rate") < 0) | ((F.col("fill_rate") > 1) & ~F.isnan("fill_rate")),
        "hour_out_of_range": F.col("hour").isNotNull() & ~F.col("hour").between(0, 23),
        "null_key": F.col("date").isNull() | F.col("hour").isNull() | F.col("adunit").isNull() | F.col("upr").isNull(),
        "adunit_unparsed": F.col("adunit").isNotNull() & page_type.isNull(),
        "adunit_untrimmed": F.col("adunit") != F.trim(F.col("adunit"), F.lit(WHITE_SPACE)),
        "day_mismatch": F.col("day").isNotNull() & F.col("date").isNotNull() & (F.col("day") != weekday_of(F.col("date"))),
    }
    one = log.agg(
        (F.count(F.lit(1)) - F.count_distinct("log_id")).alias("repeated_row"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()],
    )
    names = ["repeated_row", *checks]
    entries = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("failing_rows")) for n in names])
    return one.select(F.inline(entries))


def weekday_mismatches(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("date").isNotNull() & F.col("day").isNotNull()).withColumn(
        "true_day", weekday_of(F.col("date"))
    )
    bad = rows.where(F.col("day") != F.col("true_day"))
    return bad.groupBy("date", "day", "true_day").agg(F.count(F.lit(1)).alias("rows")).select(
        "date", "day", "true_day", F.pmod(F.col("day") - F.col("true_day"), F.lit(7)).cast("int").alias("shift"), "rows"
    )


def event_start(date: str = "date", hour: str = "hour"):
    return F.to_timestamp_ntz(F.col(date)) + F.make_dt_interval(F.lit(0), F.col(hour))


def whole_hours_between(start, end):
    """Whole hours from ``start`` to ``end``, rounded down (also when negative)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    per_hour = F.lit(3_600_000_000)
    return ((micros - F.pmod(micros, per_hour)) / per_hour).cast("bigint")


def late_rows(log: DataFrame, late_after_hours: int = 48) -> DataFrame:
    rows = log.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
    event_end = event_start() + F.make_dt_interval(F.lit(0), F.lit(1))
    rows = rows.select(
        F.to_date("loaded_at").alias("load_day"), "date", whole_hours_between(event_end, F.col("loaded_at")).alias("delay")
    )
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") >= late_after_hours).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"),
        F.min("date").alias("oldest_event_date"),
    )


def hot_adunits(log: DataFrame) -> DataFrame:
    """Ad units by share of log rows, ranked 1..N (ties by ad unit, null last)."""
    counts = log.groupBy("adunit").agg(F.count(F.lit(1)).alias("rows"))
    with_share = with_total(counts, "rows", "_total").withColumn("share", F.col("rows") / F.col("_total"))
    ranked = dense_positions(with_share, [F.col("rows").desc(), F.col("adunit").asc_nulls_last()], "rank")
    return ranked.select("adunit", "rows", "share", "rank")


def price_response(log: DataFrame) -> DataFrame:
    rows = usable_rows(log)
    cells = rows.groupBy("adunit", "upr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("fill_rate").alias("mean_fill"),
        F.avg("yield").alias("mean_yield"),
        F.avg("reward").alias("mean_reward"),
    )
    return cells.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("adunit")))


def placement_summary(log: DataFrame) -> DataFrame:
    usable = is_usable()
    per_adunit = log.where(F.col("adunit").isNotNull()).groupBy("adunit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(usable).alias("usable_rows"),
        F.sum(F.when(usable, F.col("yield") * F.col("fill_rate"))).alias("reward"),
    )
    parsed = add_placement(per_adunit)
    return parsed.groupBy("page_type", "ad_position").agg(
        F.sum("rows").alias("rows"),
        F.sum("usable_rows").alias("usable_rows"),
        F.count(F.lit(1)).alias("adunits"),
        F.coalesce(F.sum("reward"), F.lit(0.0)).alias("total_reward"),
    )


def calendar_reward_profile(log: DataFrame, holidays: DataFrame) -> DataFrame:
    rows = add_placement(usable_with_context(log, holidays))
    keys = ["page_type", "day", "hour", "is_holiday"]
    per_adunit = rows.groupBy(*keys, "adunit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("reward").alias("s_reward"),
        F.sum("fill_rate").alias("s_fill"),
        F.sum("upr").alias("s_upr"),
    )
    out = per_adunit.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("s_reward").alias("s_reward"),
        F.sum("s_fill").alias("s_fill"),
        F.sum("s_upr").alias("s_upr"),
        F.count(F.lit(1)).alias("adunits"),
    )
    return out.select(
        *keys,
        "rows",
        (F.col("s_reward") / F.col("rows")).alias("mean_reward"),
        (F.col("s_fill") / F.col("rows")).alias("mean_fill"),
        (F.col("s_upr") / F.col("rows")).alias("mean_upr"),
        "adunits",
    )


def approx_distinct_contexts(log: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per ad unit: exact usable rows and an estimate of distinct (date, hour) pairs, from one sketch each."""
    pairs = F.hll_sketch_agg(F.xxhash64("date", "hour"), F.lit(sketch_bits))
    return usable_rows(log).groupBy("adunit").agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(pairs).alias("approx_contexts"))


def approx_reward_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = usable_rows(log)
    out = rows.groupBy("adunit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("reward", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select("adunit", "rows", F.col("_q")[0].alias("reward_p50"), F.col("_q")[1].alias("reward_p90"))


def _space_saving(counters: int):
    """Per-partition SpaceSaving summary of ``adunit`` counts, in bounded memory.

    Each Arrow batch is first counted with pandas; the batch counts then update
    at most ``counters`` counters (weighted SpaceSaving: an untracked item takes
    over the smallest counter and adds to it).  A counter is at least the item's
    true count in the partition and exceeds it by at most the smallest counter,
    ``floor``; an item without a counter occurs at most ``floor`` times.

    Output: one row per counter with ``excess = counter - floor``, plus one row
    with a null ``adunit`` carrying the partition's ``floor`` and row count.
    """

    def summarize(batches):
        import heapq

        import pandas as pd

        counts: dict = {}
        heap: list = []
        total = 0
        for pdf in batches:
            seen = pdf["adunit"].value_counts(sort=False)
            total += int(seen.sum())
            for item, weight in zip(seen.index, seen.to_numpy()):
                weight = int(weight)
                if item in counts:
                    counts[item] += weight
                elif len(counts) < counters:
                    counts[item] = weight
                else:
                    while True:
                        c, victim = heapq.heappop(heap)
                        if counts.get(victim) == c:
                            break
                    del counts[victim]
                    counts[item] = c + weight
                heapq.heappush(heap, (counts[item], item))
                if len(heap) > 4 * counters:
                    heap = [(c, it) for it, c in counts.items()]
                    heapq.heapify(heap)
        if total == 0:
            return
        floor = min(counts.values()) if len(counts) >= counters else 0
        items = list(counts)
        yield pd.DataFrame(
            {
                "adunit": pd.Series(items + [None], dtype="object"),
                "excess": pd.Series([counts[i] - floor for i in items] + [0], dtype="int64"),
                "floor": pd.Series([0] * len(items) + [floor], dtype="int64"),
                "rows": pd.Series([0] * len(items) + [total], dtype="int64"),
            }
        )

    return summarize


def top_adunits(log: DataFrame, min_share: float = 0.01, counters: int = 400) -> DataFrame:
    """Heavy-hitter ad units holding at least ``min_share`` of the rows with an ad unit.

    One pass builds a SpaceSaving summary of ``counters`` counters per partition.
    The summaries merge in one aggregation, with no group holding them all: an
    item's estimate is the sum over partitions of its counter, or of the
    partition's floor where it has none, that is ``sum(excess)`` per item plus
    the sum of all floors.  Estimates never undercount and overcount by at most
    rows / ``counters`` (0.25% of rows by default), so every ad unit at or above
    ``min_share`` is reported and none below ``min_share`` minus that margin.
    """
    rows = log.where(F.col("adunit").isNotNull()).select("adunit")
    summaries = rows.mapInPandas(_space_saving(counters), "adunit string, excess long, floor long, rows long")
    merged = summaries.groupBy("adunit").agg(
        F.sum("excess").alias("excess"), F.sum("floor").alias("floor"), F.sum("rows").alias("rows")
    )
    # The null key is the single row of totals: broadcast it to every item.
    totals = merged.where(F.col("adunit").isNull()).select(
        F.lit(0).alias("_tk"), F.col("floor").alias("_floors"), F.col("rows").alias("_rows")
    )
    items = merged.where(F.col("adunit").isNotNull()).withColumn("_tk", F.lit(0))
    out = items.join(F.broadcast(totals), "_tk").withColumn("approx_rows", F.col("excess") + F.col("_floors"))
    return out.where(F.col("approx_rows") >= F.lit(min_share) * F.col("_rows")).select("adunit", "approx_rows")


def logged_prices(log: DataFrame) -> DataFrame:
    per_price = usable_rows(log).groupBy("adunit", "upr").agg(F.count(F.lit(1)).alias("_n"))
    out = per_price.groupBy("adunit").agg(
        F.sort_array(F.collect_list("upr")).alias("prices"), F.sum("_n").alias("rows")
    )
    return out.select(
        "adunit",
        "prices",
        F.size("prices").cast("int").alias("n_prices"),
        "rows",
        F.element_at("prices", 1).alias("min_price"),
        F.element_at("prices", -1).alias("max_price"),
    )


def date_range(log: DataFrame, contexts: DataFrame) -> DataFrame:
    """First and last date of the log and of the contexts, before any cleaning."""
    a = log.agg(
        F.min("date").alias("log_start"), F.max("date").alias("log_end"), F.count(F.lit(1)).alias("log_rows"),
        F.lit(None).cast("date").alias("context_start"), F.lit(None).cast("date").alias("context_end"),
        F.lit(None).cast("bigint").alias("context_rows"),
    )
    b = contexts.agg(
        F.lit(None).cast("date").alias("log_start"), F.lit(None).cast("date").alias("log_end"),
        F.lit(None).cast("bigint").alias("log_rows"),
        F.min("date").alias("context_start"), F.max("date").alias("context_end"), F.count(F.lit(1)).alias("context_rows"),
    )
    return a.unionByName(b).agg(*[F.max(c).alias(c) for c in a.columns])


def distinct_rows(log: DataFrame) -> DataFrame:
    """Exact repeats removed (nulls equal nulls, NaN equals NaN)."""
    return log.distinct()


def calendar_copies(holidays: DataFrame) -> DataFrame:
    return holidays.groupBy("date", "holiday").agg(F.count(F.lit(1)).alias("copies")).select(
        "date", "holiday", F.year("date").alias("year"), "copies"
    )


def holiday_flags(log: DataFrame, holidays: DataFrame) -> DataFrame:
    """Distinct log dates with their holiday flag and normalised holiday names."""
    per_date = log.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    names = (
        holidays.where(F.col("date").isNotNull())
        .select("date", F.upper(F.trim(F.col("holiday"), F.lit(WHITE_SPACE))).alias("name"))
        .groupBy("date")
        .agg(F.sort_array(F.collect_set("name")).alias("holiday_names"))
    )
    # Distinct holiday dates: at most 366 per calendar year, a bounded broadcast.
    out = per_date.join(F.broadcast(names), "date", "left")
    return out.select(
        "date",
        F.when(F.col("holiday_names").isNotNull(), "yes").otherwise("no").alias("is_holiday"),
        F.coalesce(F.col("holiday_names"), F.array().cast("array<string>")).alias("holiday_names"),
        "rows",
    )


def best_price_per_context(log: DataFrame, holidays: DataFrame) -> DataFrame:
    cells = context_cells(usable_with_context(log, holidays))
    pick = F.min_by(
        F.struct("upr", "n_price", "n_context", "sum_cost_e4"),
        F.struct((F.col("sum_cost_e4") / F.col("n_price")).alias("m"), F.col("upr")),
    ).alias("b")
    best = cells.groupBy(*CONTEXT_COLS).agg(pick).select(*CONTEXT_COLS, "b.*")
    return best.select(
        "adunit", "day", "hour", "is_holiday", "is_weekend", "upr",
        (F.col("n_price") / F.col("n_context")).alias("action_probability"),
        (F.col("sum_cost_e4") / F.col("n_price") / F.lit(10000.0)).alias("est_cost"),
        F.col("n_price").alias("n"),
    )


def slot_cells(rows: DataFrame) -> DataFrame:
    """Per slot and price: rows, cost sum (exact) and reward sum."""
    return rows.groupBy("adunit", "day", "hour", "upr").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cost_e4").alias("sum_cost_e4"),
        F.sum("reward").alias("sum_reward"),
    )


def best_from_slot_cells(cells: DataFrame) -> DataFrame:
    """Lowest mean cost per slot, ties to the lower price; with the slot's price count."""
    pick = F.min_by(
        F.struct("upr", "n", "sum_reward"),
        F.struct((F.col("sum_cost_e4") / F.col("n")).alias("m"), F.col("upr")),
    ).alias("b")
    out = cells.groupBy("adunit", "day", "hour").agg(pick, F.count(F.lit(1)).alias("prices_tried"))
    return out.select(
        "adunit", "day", "hour", "b.upr",
        (F.col("b.sum_reward") / F.col("b.n")).alias("mean_reward"),
        F.col("b.n").alias("n"),
        "prices_tried",
    )


def best_price_per_slot(log: DataFrame) -> DataFrame:
    rows = usable_rows(log).withColumn("day", weekday_of(F.col("date")))
    return best_from_slot_cells(slot_cells(rows))


def monthly_trend(log: DataFrame) -> DataFrame:
    """Per ad unit and month of the date: usable rows, mean price, mean reward.

    Drift in these is the signal to retrain: the policy prices from history, so a
    placement whose prices or revenue move month over month needs a new model.
    ``reward_change`` is the mean reward minus that of the ad unit's previous
    month with traffic.
    """
    rows = usable_rows(log).withColumn("month", F.trunc("date", "month"))
    per_month = rows.groupBy("adunit", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("upr").alias("mean_upr"),
        F.avg("reward").alias("mean_reward"),
        F.count_distinct("upr").alias("prices_tried"),
    )
    prev = F.lag("mean_reward").over(Window.partitionBy("adunit").orderBy("month"))
    return per_month.withColumn("reward_change", F.col("mean_reward") - prev)


def reporting_gaps(log: DataFrame) -> DataFrame:
    """Stretches of days without a row of an ad unit, from its first day to the log's last one.

    Each present day is compared with the ad unit's next one.  Returns adunit, gap_start
    and gap_end, the first and last missing day, days, and ongoing, whether the ad unit
    has not reported since.  Rows without a date or an ad unit say nothing about presence,
    but any row's date counts for the log's last day.
    """
    present = log.where("adunit is not null and date is not null").select("adunit", "date").distinct()
    last = log.agg(F.max("date").alias("last")).withColumn("_k", F.lit(0))
    following = F.lead("date").over(Window.partitionBy("adunit").orderBy("date"))
    # One row with the last day.
    days = present.withColumn("next", following).withColumn("_k", F.lit(0)).join(F.broadcast(last), "_k")
    gaps = days.select("adunit", F.date_add("date", 1).alias("gap_start"), F.coalesce(F.date_sub("next", 1), "last").alias("gap_end"), F.col("next").isNull().alias("ongoing"))
    return gaps.where("gap_start <= gap_end").select("adunit", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("days"), "ongoing")


def tree_report(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Traffic and reward of every node of the ad-unit tree.

    ``rows`` are distinct usable log rows, ``requests`` has the ad requests of each log_id;
    a missing or negative number counts as 0.  A node is a beginning of an ad unit's path,
    '' the whole tree.  Returns node, level, adunits (distinct paths at or below it),
    observations, requests and mean_reward, the mean weighted by requests.
    """
    counted = rows.join(requests.select("log_id", "requests"), "log_id", "left")
    n = F.greatest(F.coalesce("requests", F.lit(0)), F.lit(0)).cast("bigint")
    # Rows are added up per path first, so a busy ad unit is one row in all of its nodes.
    paths = counted.groupBy(tree_path(F.col("adunit")).alias("path")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(n).alias("requests"),
        F.sum(F.col("cost_e4").cast("decimal(19,0)") * n).cast("decimal(38,0)").alias("cost_e4"),
    )
    beginnings = F.transform(F.sequence(F.lit(0), F.size("path")), lambda i: F.struct(F.array_join(F.slice("path", F.lit(1), i), "/").alias("node"), i.alias("level")))
    nodes = paths.select(F.inline(beginnings), "observations", "requests", "cost_e4").groupBy("node", "level").agg(
        F.count(F.lit(1)).alias("adunits"), *[F.sum(c).alias(c) for c in ("observations", "requests", "cost_e4")]
    )
    mean = F.when(F.col("requests") > 0, -F.col("cost_e4").cast("double") / F.col("requests") / F.lit(10000.0) + F.lit(0.0))
    return nodes.select("node", "level", "adunits", "observations", "requests", mean.alias("mean_reward"))
