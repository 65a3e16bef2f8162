"""The schedule layout, the single JSON object and dense grids."""

import datetime as dt
import json

from pricebandit.operators.schedule import (
    collate_schedule,
    dedupe_slots,
    dense_schedule,
    hourly_price_lists,
    preview_slots,
    schedule_json,
    sort_slots,
)

D = dt.date
PRICED = [
    ("/a", D(2023, 3, 6), 0, 10, 3.0),
    ("/a", D(2023, 3, 6), 0, 2, 1.5),
    ("/a", D(2023, 3, 13), 0, 2, 4.5),
    ("/a", D(2023, 3, 8), 2, 0, 6.0),
    ("/b", D(2023, 3, 7), 1, 23, 7.5),
    ('/c "q"', D(2023, 3, 7), 1, 24, 0.0001),
]


def priced(spark):
    return spark.createDataFrame(PRICED, "adunit string, date date, day int, hour int, upr double")


def test_schedule_json_fixture(spark):
    slots = dedupe_slots(priced(spark))
    text = schedule_json(collate_schedule(slots)).first().json
    assert text == '{"/a":[[1.5,3.0],[6.0]],"/b":[[7.5]],"/c \\"q\\"":[[0.0001]]}'
    parsed = json.loads(text)
    assert parsed["/a"] == [[1.5, 3.0], [6.0]]


def test_dedupe_and_lists(spark):
    slots = {(r.adunit, r.day, r.hour): r for r in dedupe_slots(priced(spark)).collect()}
    assert slots[("/a", 0, 2)].date == D(2023, 3, 6) and slots[("/a", 0, 2)].dates_in_slot == 2
    lists = {(r.adunit, r.day): (r.hours, r.prices) for r in hourly_price_lists(dedupe_slots(priced(spark))).collect()}
    assert lists[("/a", 0)] == ([2, 10], [1.5, 3.0])


def test_dense_grid(spark):
    grids = {r.adunit: r for r in dense_schedule(dedupe_slots(priced(spark))).collect()}
    a = grids["/a"]
    assert len(a.grid) == 7 and all(len(d) == 24 for d in a.grid)
    assert a.grid[0][2] == 1.5 and a.grid[0][10] == 3.0 and a.grid[2][0] == 6.0 and a.grid[1][0] is None
    assert (a.filled, a.dropped_slots) == (3, 0)
    assert (grids['/c "q"'].filled, grids['/c "q"'].dropped_slots) == (0, 1)


def test_positions(spark):
    slots = dedupe_slots(priced(spark))
    rows = sort_slots(slots).orderBy("position").collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert [(r.adunit, r.day, r.hour) for r in rows] == [("/a", 0, 2), ("/a", 0, 10), ("/a", 2, 0), ("/b", 1, 23), ('/c "q"', 1, 24)]
    top = preview_slots(slots, 2).orderBy("position").collect()
    assert [(r.position, r.hour) for r in top] == [(1, 2), (2, 10)]


def test_schedule_records_round_trip(spark):
    import tempfile

    from pricebandit.plans.recommend import write_schedule_records

    schedule = collate_schedule(dedupe_slots(priced(spark)))
    path = write_schedule_records(schedule, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/records")
    back = {r.adunit: [list(d) for d in r.collated_uprs] for r in spark.read.schema(schedule.schema).json(path).collect()}
    assert back == {r.adunit: [list(d) for d in r.collated_uprs] for r in schedule.collect()}
