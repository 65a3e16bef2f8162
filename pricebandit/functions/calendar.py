"""Weekday, weekend and public-holiday features.

The weekday is derived from the date, Monday=0 to Sunday=6; an exported ``day``
column is trusted only on request because exports have numbered weekdays differently.
"Weekend" means a weekday above ``weekend_from - 1``; the default of 6 flags
Sunday only, as the original pricing scheme did.

Holidays are matched on the date value.  The calendar is reduced to its distinct
dates before the join, so a date listed twice (or carrying two holidays) never
duplicates a log row.  Distinct dates are a provably small table (at most 366 per
calendar year), which is why that side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public holidays generated by rule: (name, how the date is found).  Fixed-date
# holidays give month and day; moving ones give an offset in days from Easter Sunday.
HOLIDAY_RULES = [
    ("New Year", ("fixed", 1, 1)),
    ("Good Friday", ("easter", -2)),
    ("Easter Sunday", ("easter", 0)),
    ("Easter Monday", ("easter", 1)),
    ("King's Day", ("kings_day",)),
    ("Liberation Day", ("fixed", 5, 5)),
    ("Ascension Day", ("easter", 39)),
    ("Whit Sunday", ("easter", 49)),
    ("Whit Monday", ("easter", 50)),
    ("Christmas Day", ("fixed", 12, 25)),
    ("Second Christmas Day", ("fixed", 12, 26)),
]


def weekday_of(date: Column) -> Column:
    """Monday=0 .. Sunday=6 (``F.dayofweek`` would give Sunday=1)."""
    return F.weekday(date)


def weekend_flag(day_num: Column, weekend_from: int = 6) -> Column:
    return F.when(day_num.isNull(), F.lit(None).cast("string")).when(
        day_num >= weekend_from, F.lit("yes")
    ).otherwise(F.lit("no"))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-null holiday dates, as ``_holiday_date``."""
    return (
        holidays.select(F.col("date").alias("_holiday_date"))
        .where(F.col("_holiday_date").isNotNull())
        .distinct()
    )


def add_holiday_flag(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday`` ('yes'/'no'); never adds or removes rows."""
    hd = F.broadcast(holiday_dates(holidays))
    joined = df.join(hd, df[date_col] == hd["_holiday_date"], "left")
    return joined.withColumn(
        "is_holiday", F.when(F.col("_holiday_date").isNotNull(), "yes").otherwise("no")
    ).drop("_holiday_date")


def add_calendar_features(
    df: DataFrame,
    holidays: DataFrame,
    day_col: str = "day",
    weekend_from: int = 6,
    trust_day: bool = False,
) -> DataFrame:
    """Replace or add ``day_col`` with the weekday of ``date``; add the two flags.

    ``trust_day`` keeps the weekday that the export wrote.
    """
    out = df if trust_day else df.withColumn(day_col, weekday_of(F.col("date")))
    out = out.withColumn("is_weekend", weekend_flag(F.col(day_col), weekend_from))
    return add_holiday_flag(out, holidays)


def stack_calendars(*calendars: DataFrame) -> DataFrame:
    """Stack holiday tables (for example one per year) by column name, keeping duplicates."""
    if not calendars:
        raise ValueError("no calendar given")
    out = calendars[0].select("date", "holiday")
    for cal in calendars[1:]:
        out = out.unionByName(cal.select("date", "holiday"))
    return out


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus)."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (a * 19 + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l_ = (e * 2 + i * 2 - h - k + 32) % 7
    m = F.floor((a + h * 11 + l_ * 22) / 451).cast("int")
    month = F.floor((h + l_ - m * 7 + 114) / 31).cast("int")
    day = (h + l_ - m * 7 + 114) % 31 + 1
    return F.make_date(y, month, day)


def _rule_date(year: Column, easter: Column, rule: tuple) -> Column:
    kind = rule[0]
    if kind == "fixed":
        return F.make_date(year, F.lit(rule[1]), F.lit(rule[2]))
    if kind == "easter":
        return F.date_add(easter, rule[1])
    april_27 = F.make_date(year, F.lit(4), F.lit(27))
    return F.when(weekday_of(april_27) == 6, F.date_sub(april_27, 1)).otherwise(april_27)


def holiday_calendar(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per rule holiday of every year in ``years``: ``(date, holiday)``.

    Two holidays on one date stay two rows.
    """
    y = F.col(year_col).cast("int")
    easter = easter_sunday(y)
    entries = F.array(
        *[
            F.struct(_rule_date(y, easter, rule).alias("date"), F.lit(name).alias("holiday"))
            for name, rule in HOLIDAY_RULES
        ]
    )
    return years.select(F.inline(entries))


def years_spanned(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Every year from the smallest to the largest year of non-null ``date_col``."""
    bounds = dates.agg(
        F.min(F.year(date_col)).alias("first"), F.max(F.year(date_col)).alias("last")
    ).where(F.col("first").isNotNull())
    return bounds.select(F.explode(F.sequence("first", "last")).alias("year"))
