"""Raw CSV exports: binding by header, validation and quarantine."""

from pricebandit.sources.csv_lines import accepted_rows, lexical_action_vocabulary, parse_export_lines, rejected_lines, reject_summary

# Made-up export lines for the test.
LINES = [
    ("a.csv", 1, "date,day,hour,adunit,upr,yield,fill_rate\r"),
    ("a.csv", 2, "2024-01-02,1,5,/1/s/AT_x/top,1.50, 2.0,0.5\r"),
    ("a.csv", 3, '2024-01-02,1,6,"/1/s,x/AT_x/top",10.5,NA,0.5\r'),
    ("a.csv", 4, "02.01.2024,1,6,/u,1.5,1,1\r"),
    ("a.csv", 5, "2024-01-02,1,x,/u,1.5,1,1\r"),
    ("a.csv", 6, "2024-01-02,1,6,/u,abc,1,1\r"),
    ("a.csv", 7, "2024-01-02,1,6,/u\r"),
    ("a.csv", 8, "\r"),
    ("a.csv", 9, "date,day,hour,adunit,upr,yield,fill_rate\r"),
    ("b.csv", 1, "upr,adunit,hour,day,date,fill_rate,yield,impressions"),
    ("b.csv", 2, "3.0,/1/BT_x/Feed,7,2,2024-01-03,0.25,,100"),
    ("b.csv", 3, "2024/01/03,/1/BT_x/Feed,7,2,2024-01-03,0.25,1,100"),
    ("b.csv", 4, "upr,adunit,hour,day,date,fill_rate,yield"),
]


def test_parse_binds_by_name_and_quarantines(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    parsed = parse_export_lines(lines)
    acc = {(r.file_name, r.line_no): r for r in accepted_rows(parsed).collect()}
    assert sorted(acc) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2)]
    r = acc[("a.csv", 2)]
    assert (r.hour, r.adunit, r.upr, r["yield"], r.fill_rate) == (5, "/1/s/AT_x/top", 1.5, 2.0, 0.5)
    assert acc[("a.csv", 3)].adunit == "/1/s,x/AT_x/top" and acc[("a.csv", 3)]["yield"] is None
    b = acc[("b.csv", 2)]
    assert (b.upr, b.adunit, b.hour, b.day, b.fill_rate, b["yield"]) == (3.0, "/1/BT_x/Feed", 7, 2, 0.25, None)
    rej = {(r.file_name, r.line_no): r.reason for r in rejected_lines(parsed).collect()}
    assert rej == {
        ("a.csv", 4): "bad_date", ("a.csv", 5): "bad_integer", ("a.csv", 6): "bad_number",
        ("a.csv", 7): "field_count", ("a.csv", 9): "bad_date", ("b.csv", 3): "bad_number", ("b.csv", 4): "field_count",
    }
    summary = {(r.file_name, r.reason): (r.lines, r.first_line_no) for r in reject_summary(rejected_lines(parsed)).collect()}
    assert summary[("a.csv", "bad_date")] == (2, 4)
    vocab = {r.upr_text: r.action_id for r in lexical_action_vocabulary(parsed).collect()}
    assert vocab == {"1.50": 0, "10.5": 1, "3.0": 2}


def test_quoted_header_empty_first_field_and_missing_header(spark):
    header = '"adunit","date",day,hour,upr,yield,fill_rate'
    rows = [("a", 1, header), ("a", 2, ",2024-01-02,1,5,1.5,2.0,0.5\r\r"), ("a", 3, "/n/x,2024-01-02,1,5,1.5,2.0,0.5\r"), ("b", 2, "/n/x,2024-01-02,1,5,1.5,2.0,0.5")]
    got = {(r.file_name, r.line_no): r for r in parse_export_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).collect()}
    assert got["a", 3].reason is None and (got["a", 3].adunit, got["a", 3].hour, got["a", 3].fill_rate) == ("/n/x", 5, 0.5)
    assert got["a", 2].reason != "field_count" and got["a", 2].upr == 1.5
    assert got["b", 2].reason == "bad_header"


def test_quotes_enclose_whole_fields(spark):
    header = "adunit,date,day,hour,upr,yield,fill_rate"
    fields = {'"/a\u2028,b"': "/a\u2028,b", '"/a"b/c': None, '"/a"b"': None, '""': "", '/a"b"': '/a"b"'}
    rows = [("a", 1, header)] + [("a", i, f"{f},2024-01-02,1,5,1.5,2.0,0.5") for i, f in enumerate(fields, 2)]
    got = parse_export_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).orderBy("line_no").collect()
    assert [None if r.reason else r.adunit for r in got] == list(fields.values())
    assert {r.reason for r in got} == {None, "field_count"}
