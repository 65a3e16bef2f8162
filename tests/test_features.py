"""Hand-worked cases for cleaning, cost, calendar, placement and JSON numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricebandit.functions.adunit import parse_adunit_cols
from pricebandit.functions.calendar import easter_sunday, holiday_calendar
from pricebandit.functions.jsonfmt import json_number
from pricebandit.functions.reward import usable_rows
from pricebandit.operators.context import action_probability, calendar_flags
from pricebandit.sources.tables import FEEDBACK_LOG_SCHEMA, HOLIDAYS_SCHEMA

D = dt.date
UNIT = "/1/s/AT_x/top"


def log_df(spark, rows):
    full = [
        (i, d, None, h, UNIT, upr, y, f, dt.datetime(2023, 6, 1)) for (i, d, h, upr, y, f) in rows
    ]
    return spark.createDataFrame(full, FEEDBACK_LOG_SCHEMA)


def test_cost_rounding_is_half_to_even(spark):
    rewards = [0.00005, 0.00015, 0.00025, 0.00305, 0.12345]
    rows = [(i, D(2023, 3, 6), 9, 1.0, r, 1.0) for i, r in enumerate(rewards)]
    got = {r.log_id: r.cost for r in usable_rows(log_df(spark, rows)).collect()}
    assert [got[i] for i in range(5)] == [0.0, -0.0001, -0.0002, -0.0031, -0.1234]
    assert all(str(got[0]) == "0.0" for _ in [0])


def test_flags_cost_and_propensity(spark):
    rows = [
        (1, D(2023, 3, 6), 9, 1.5, 2.0, 0.5),
        (2, D(2023, 3, 13), 9, 1.5, 4.0, 0.75),
        (3, D(2023, 3, 20), 9, 10.5, 12.0, 0.25),
        (4, D(2023, 3, 27), 9, 3.0, 5.0, 0.5),
        (5, D(2023, 3, 6), 9, 3.0, None, 0.5),
        (6, D(2023, 4, 10), 9, 3.0, 4.0, 0.5),
        (7, D(2023, 3, 4), 10, 1.5, 1.0, 1.0),
        (8, D(2023, 3, 5), 10, 1.5, 1.0, 0.0),
        (9, D(2023, 3, 5), 10, 1.5, float("nan"), 1.0),
    ]
    hol = spark.createDataFrame([(D(2023, 4, 10), "Easter Monday"), (D(2023, 4, 10), "EASTER MONDAY ")], HOLIDAYS_SCHEMA)
    got = {r.log_id: r for r in action_probability(log_df(spark, rows), hol).collect()}
    assert sorted(got) == [1, 2, 3, 4, 6, 7, 8]
    expect = {
        1: (0, "no", "no", -1.0, 0.5),
        2: (0, "no", "no", -3.0, 0.5),
        3: (0, "no", "no", -3.0, 0.25),
        4: (0, "no", "no", -2.5, 0.25),
        6: (0, "yes", "no", -2.0, 1.0),
        7: (5, "no", "no", -1.0, 1.0),
        8: (6, "no", "yes", 0.0, 1.0),
    }
    for i, (day, hol_flag, wkd, cost, p) in expect.items():
        r = got[i]
        assert (r.day, r.is_holiday, r.is_weekend, r.cost, r.action_probability) == (day, hol_flag, wkd, cost, p)


def test_calendar_flags_keep_every_row(spark):
    rows = [(1, None, 3, 1.0, 1.0, 1.0), (2, D(2016, 5, 5), 3, 1.0, 1.0, 1.0), (2, D(2016, 5, 5), 3, 1.0, 1.0, 1.0)]
    hol = spark.createDataFrame([(D(2016, 5, 5), "Ascension Day"), (D(2016, 5, 5), "Liberation Day")], HOLIDAYS_SCHEMA)
    out = calendar_flags(log_df(spark, rows), hol).orderBy("log_id").collect()
    assert len(out) == 3
    assert (out[0].day_num, out[0].is_weekend, out[0].is_holiday) == (None, None, "no")
    assert (out[1].day_num, out[1].is_weekend, out[1].is_holiday) == (3, "no", "yes")


PATHS = [
    ("/1/s/web/home/sky", 5, "home", "sky"),
    ("/1/s/AT_x/top", 4, "AT_x", "top"),
    ("/1/BT_x/Feed", 3, "BT_x", "Feed"),
    ("/AA_x/right1", 2, "AA_x", "right1"),
    ("/1/s/at_x/top", 4, "not_available", "top"),
    ("/1/s/AT_x/sky", 4, "AT_x", "not_available"),
    ("/1/s/AT_x/top/", 5, "top", ""),
    ("1/s/web/home/sky", 4, "not_available", "not_available"),
    ("/1/2/3/4/AT_x/top", 6, None, None),
    ("/top", 1, None, None),
    ("", 0, None, None),
    (None, None, None, None),
]


def test_parse_adunit_depth_rules(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PATHS], "adunit string")
    n, pt, pos = parse_adunit_cols(F.col("adunit"))
    got = {r.adunit: (r.n, r.pt, r.pos) for r in df.select("adunit", n.alias("n"), pt.alias("pt"), pos.alias("pos")).collect()}
    for path, pieces, page_type, position in PATHS:
        assert got[path] == (pieces, page_type, position), path


EASTER = {2016: D(2016, 3, 27), 2022: D(2022, 4, 17), 2023: D(2023, 4, 9), 2024: D(2024, 3, 31), 2025: D(2025, 4, 20), 2000: D(2000, 4, 23), 1943: D(1943, 4, 25)}


def test_easter_and_calendar(spark):
    years = spark.createDataFrame([(y,) for y in EASTER], "year int")
    got = {r.year: r.e for r in years.select("year", easter_sunday(F.col("year")).alias("e")).collect()}
    assert got == EASTER
    cal = holiday_calendar(spark.createDataFrame([(2016,), (2025,)], "year int")).collect()
    by_name = {(r.date.year, r.holiday): r.date for r in cal}
    assert len(cal) == 22
    assert by_name[(2016, "Ascension Day")] == D(2016, 5, 5) == by_name[(2016, "Liberation Day")]
    assert by_name[(2025, "King's Day")] == D(2025, 4, 26)
    assert by_name[(2016, "Whit Monday")] == D(2016, 5, 16)


@pytest.mark.parametrize(
    "value,text",
    [(3.0, "3.0"), (1.5, "1.5"), (0.0001, "0.0001"), (1.2e-5, "0.000012"), (1e7, "10000000.0"),
     (12345678.5, "12345678.5"), (0.30000000000000004, "0.30000000000000004"), (-2.5e-4, "-0.00025"), (None, "null")],
)
def test_json_number(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(json_number(F.col("x")).alias("t")).first().t == text


def test_holiday_names_are_trimmed_and_merged(spark):
    from pricebandit.operators.profile import holiday_flags

    rows = [(1, D(2024, 12, 25), 2, 1.0, 1.0, 1.0), (2, D(2024, 12, 25), 2, 1.0, 1.0, 1.0), (3, D(2024, 12, 27), 2, 1.0, 1.0, 1.0)]
    hol = spark.createDataFrame(
        [(D(2024, 12, 25), "Christmas Day"), (D(2024, 12, 25), "CHRISTMAS DAY \t"), (D(2024, 12, 25), "Christmas Day")],
        HOLIDAYS_SCHEMA,
    )
    got = {r.date: r for r in holiday_flags(log_df(spark, rows), hol).collect()}
    assert (got[D(2024, 12, 25)].is_holiday, got[D(2024, 12, 25)].holiday_names, got[D(2024, 12, 25)].rows) == ("yes", ["CHRISTMAS DAY"], 2)
    assert (got[D(2024, 12, 27)].is_holiday, got[D(2024, 12, 27)].holiday_names) == ("no", [])


def test_json_numbers_are_shortest_round_trip_text(spark):
    import random
    from decimal import Decimal

    rng = random.Random(1)
    values = [rng.uniform(0, 50) for _ in range(500)] + [rng.uniform(0, 1) * 10 ** rng.randint(-9, 12) for _ in range(500)]
    values += [round(rng.uniform(0, 20), 2) for _ in range(300)]

    def shortest(x):
        text = format(Decimal(repr(x)), "f")
        return text if "." in text else text + ".0"

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.x: r.t for r in df.select("x", json_number(F.col("x")).alias("t")).collect()}
    assert all(got[v] == shortest(v) and float(got[v]) == v for v in values)
