"""Sources and sinks by round trip through a fresh folder."""

import datetime as dt
import tempfile

import pytest

from pricebandit.functions.calendar import stack_calendars
from pricebandit.operators.vocab import encode_features
from pricebandit.sources.csv_files import load_feedback_csv_files, read_export_lines
from pricebandit.sources.tables import HOLIDAYS_SCHEMA, register_tables

# Made-up export files for the test: two files with different column orders.
FILE_A = "date,day,hour,adunit,upr,yield,fill_rate\r\n2024-01-02,1,5,/1/s/AT_x/top,1.50,2.0,0.5\r\n2024/01/02,1,5,/u,1,1,1\r\n"
FILE_B = 'upr,adunit,hour,day,date,fill_rate,yield,impressions\n3.0,"/1/BT_x,y/Feed",7,2,2024-01-03,0.25,,100\n'


def test_csv_files_bind_by_header_name(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{base}/a.csv", "w") as fh:
        fh.write(FILE_A)
    with open(f"{base}/b.csv", "w") as fh:
        fh.write(FILE_B)
    accepted, rejected = load_feedback_csv_files(spark, f"{base}/*.csv", f"{base}/out")
    acc = {(r.file_name, r.line_no): r for r in spark.read.parquet(accepted).collect()}
    assert set(acc) == {("a.csv", 2), ("b.csv", 2)}
    assert (acc[("a.csv", 2)].upr, acc[("a.csv", 2)].hour) == (1.5, 5)
    b = acc[("b.csv", 2)]
    assert (b.upr, b.adunit, b.date, b.fill_rate, b["yield"]) == (3.0, "/1/BT_x,y/Feed", dt.date(2024, 1, 3), 0.25, None)
    rej = spark.read.parquet(rejected).collect()
    assert [(r.file_name, r.line_no, r.reason) for r in rej] == [("a.csv", 3, "bad_date")]


def test_views_serve_spark_sql(spark, odd_dir):
    register_tables(spark, odd_dir, ["scoring_contexts"])
    n = spark.sql("SELECT count(*) AS n FROM (SELECT DISTINCT date, adunit, day, hour FROM scoring_contexts)").first().n
    assert n == spark.read.parquet(f"{odd_dir}/scoring_contexts.parquet").distinct().count()


def test_strict_encoding_names_the_unseen_value(spark):
    codes = spark.createDataFrame([("page_type", "AT_x", 0)], "feature string, value string, code int")
    rows = spark.createDataFrame([("AT_x",), ("BT_new",)], "page_type string")
    lenient = encode_features(rows, codes, ["page_type"]).orderBy("page_type").collect()
    assert [r.page_type_code for r in lenient] == [0, None]
    with pytest.raises(Exception, match="BT_new"):
        encode_features(rows, codes, ["page_type"], on_unseen="error").collect()


def test_stack_keeps_duplicates(spark):
    a = spark.createDataFrame([(dt.date(2022, 1, 1), "New Year")], HOLIDAYS_SCHEMA)
    b = spark.createDataFrame([("2023 copy", dt.date(2022, 1, 1))], "holiday string, date date")
    assert stack_calendars(a, b).count() == 2


def test_large_file_is_read_by_several_tasks(spark, tmp_path):
    # Made-up lines with both line ends, empty lines and a carriage return within a line.
    lines = ["date,day,hour,adunit,upr,yield,fill_rate\r"] + [["", "\r", f"2024-01-02,1,{i % 24},/n/{i},1.5,2,0.5\r", f"a\rb{i}", "é" * (i % 50)][i % 5] for i in range(2000)]
    for name, mine in (("one", lines), ("two", lines[:700])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_bytes("\n".join(mine).encode())
    settings = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert spark.read.text(f"{tmp_path}/one", lineSep="\n").rdd.getNumPartitions() > 5
        got = sorted(tuple(r) for r in read_export_lines(spark, str(tmp_path)).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == [(f"{name}/part.csv", i, line) for name, mine in (("one", lines), ("two", lines[:700])) for i, line in enumerate(mine, 1)]
