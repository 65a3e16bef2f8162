"""From priced contexts to the published price schedule.

Scoring contexts are reduced to distinct ``(date, adunit, hour)`` with the
weekday taken from the date.  Several dates can fall on one slot
``(adunit, day, hour)``; the earliest date wins (then the lower price).  The
schedule lists, per ad unit, its days in ascending order and within each day the
prices of its hours in ascending numeric hour order.  Lists are sorted inside the
aggregate, never by relying on a sort surviving a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.functions.adunit import add_placement
from pricebandit.functions.calendar import add_calendar_features
from pricebandit.functions.jsonfmt import json_number, json_string
from pricebandit.operators.keys import dense_positions

SLOT = ["adunit", "day", "hour"]


def distinct_contexts(contexts: DataFrame) -> DataFrame:
    """Distinct ``(date, adunit, day, hour)`` lines of an export, with line counts."""
    return contexts.groupBy("date", "adunit", "day", "hour").agg(F.count(F.lit(1)).alias("lines"))


def contexts_to_price(contexts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Distinct complete contexts with calendar and placement features.

    The exported weekday is ignored and derived from the date.
    """
    ctx = (
        contexts.where(F.col("date").isNotNull() & F.col("adunit").isNotNull() & F.col("hour").isNotNull())
        .select("date", "adunit", "hour")
        .distinct()
    )
    return add_placement(add_calendar_features(ctx, holidays))


def dedupe_slots(priced: DataFrame) -> DataFrame:
    """One context per slot: earliest date, then lower price; with the slot's count."""
    out = priced.groupBy(*SLOT).agg(
        F.min_by(F.struct("date", "upr"), F.struct("date", "upr")).alias("b"),
        F.count(F.lit(1)).alias("dates_in_slot"),
    )
    return out.select(*SLOT, "b.date", "b.upr", "dates_in_slot")


def hourly_price_lists(slots: DataFrame) -> DataFrame:
    """Per ad unit and day: hours ascending and their prices in the same order."""
    out = slots.groupBy("adunit", "day").agg(
        F.sort_array(F.collect_list(F.struct("hour", "upr"))).alias("_l")
    )
    return out.select(
        "adunit",
        "day",
        F.transform("_l", lambda e: e["hour"]).alias("hours"),
        F.transform("_l", lambda e: e["upr"]).alias("prices"),
    )


def collate_schedule(slots: DataFrame) -> DataFrame:
    """``(adunit, collated_uprs)``: days ascending, each its hourly prices; gaps close up."""
    days = hourly_price_lists(slots)
    out = days.groupBy("adunit").agg(F.sort_array(F.collect_list(F.struct("day", "prices"))).alias("_d"))
    return out.select("adunit", F.transform("_d", lambda e: e["prices"]).alias("collated_uprs"))


def dense_schedule(slots: DataFrame) -> DataFrame:
    """A fixed 7 x 24 grid per ad unit; empty slots are null.

    Slots whose hour is outside 0..23 cannot be placed and are counted in
    ``dropped_slots``.
    """
    valid = F.col("hour").between(0, 23) & F.col("day").between(0, 6)
    out = slots.groupBy("adunit").agg(
        F.map_from_entries(
            F.collect_list(F.when(valid, F.struct((F.col("day") * 24 + F.col("hour")).alias("k"), F.col("upr"))))
        ).alias("_m"),
        F.count_if(~valid).cast("int").alias("dropped_slots"),
    )
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(6)),
        lambda d: F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.try_element_at(F.col("_m"), d * 24 + h)),
    )
    out = out.withColumn("grid", grid)
    filled = F.size(F.filter(F.flatten("grid"), lambda x: x.isNotNull())).cast("int")
    return out.select("adunit", "grid", filled.alias("filled"), "dropped_slots")


def schedule_json(schedule: DataFrame) -> DataFrame:
    """The whole schedule as one JSON object ``{adunit: [[price, ...], ...]}``.

    Each ad unit's entry is rendered on the executors; only the finished
    fragments, one per ad unit, are gathered into the single object, keyed in
    code-point order.
    """
    day_text = lambda day: F.concat(F.lit("["), F.array_join(F.transform(day, json_number), ","), F.lit("]"))
    value = F.concat(F.lit("["), F.array_join(F.transform("collated_uprs", day_text), ","), F.lit("]"))
    frags = schedule.select("adunit", F.concat(json_string(F.col("adunit")), F.lit(":"), value).alias("frag"))
    whole = frags.agg(F.sort_array(F.collect_list(F.struct("adunit", "frag"))).alias("_f"))
    return whole.select(
        F.concat(F.lit("{"), F.array_join(F.transform("_f", lambda e: e["frag"]), ","), F.lit("}")).alias("json")
    )


def sort_slots(slots: DataFrame) -> DataFrame:
    """Slots numbered 1..N by ad unit (code-point order), day, hour."""
    numbered = dense_positions(slots.select(*SLOT, "upr"), [F.col(c) for c in SLOT])
    return numbered.select("position", *SLOT, "upr")


def preview_slots(slots: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` slots in schedule order (a top-n, not a full sort)."""
    top = slots.select(*SLOT, "upr").orderBy(*SLOT).limit(n)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*SLOT)).cast("bigint").alias("position"), *SLOT, "upr"
    )


def schedule_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two slot tables per ad unit, weekday and hour.

    ``change`` is 'added' (slot only in the current schedule), 'removed' (only in
    the previous), 'changed' (price differs) or 'unchanged'.
    """
    old = previous.select(*SLOT, F.col("upr").alias("previous_upr"))
    new = current.select(*SLOT, "upr")
    both = old.join(new, SLOT, "full_outer")
    change = (
        F.when(F.col("previous_upr").isNull(), "added")
        .when(F.col("upr").isNull(), "removed")
        .when(F.col("previous_upr") != F.col("upr"), "changed")
        .otherwise("unchanged")
    )
    return both.select(*SLOT, "previous_upr", "upr", change.alias("change"))
