"""Raw CSV exports: typed log rows by header name, with a quarantine.

Exports arrive as text lines ``(file_name, line_no, line)``.  Line 1 of each file
is its header, and files differ in column order and width, so fields are bound
by header *name*.  Every field is validated; a failing line is quarantined with
the first reason found, in the order field count, date, integers, numbers.

* one trailing carriage return is stripped and empty lines are skipped;
* a field may be double-quoted (quotes removed, commas inside kept), but not in part;
* numeric fields are trimmed, and 'NA', 'NaN', 'null' or empty mean null;
* dates must be ``yyyy-MM-dd``; day and hour integers; prices and metrics decimal;
* columns beyond the known ones are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTPUT_COLUMNS = ["date", "day", "hour", "adunit", "upr", "yield", "fill_rate"]
INTEGER_FIELDS = ["day", "hour"]
NUMBER_FIELDS = ["upr", "yield", "fill_rate"]
NULL_TOKENS = ["NA", "NaN", "null", ""]

# One field: a double-quoted run (commas allowed inside) or a run without commas,
# after a comma; a comma is put before the line, so that an empty first field counts.
# Matching fields left to right is linear in the line length.
_FIELD = r',("[^"]*"(?=,|\z)|[^,]*)'
# Text between a closing quote and the next comma: where the field ends is anybody's guess.
_BAD_QUOTE = r'(?s)^"[^"]*".'
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'(?s)^"([^"]*)"\z', "$1")


def _clean_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def _fields(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), _unquote)


def _field(col_name: str) -> Column:
    idx = F.array_position(F.col("_header"), F.lit(col_name)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("_fields"), idx))


def _is_null_token(v: Column) -> Column:
    return v.isNull() | v.isin(NULL_TOKENS)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields and ``reason`` (null when accepted)."""
    lines = _clean_lines(lines)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", _fields(F.col("line")).alias("_header")
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    # One header per file: a table that grows with the number of files, not lines.
    data = data.join(headers, "file_name", "left")
    data = data.withColumn("_fields", _fields(F.col("line")))
    # A file whose header is missing or lacks a column can't be bound by name.
    bad_header = F.coalesce(F.size(F.array_intersect("_header", F.array(*map(F.lit, OUTPUT_COLUMNS)))) < len(OUTPUT_COLUMNS), F.lit(True))
    raw = {c: _field(c) for c in OUTPUT_COLUMNS}
    trimmed = {c: F.trim(raw[c]) for c in INTEGER_FIELDS + NUMBER_FIELDS}
    date_raw = F.trim(raw["date"])
    bad_count = (F.size("_fields") != F.size("_header")) | F.exists("_fields", lambda x: x.rlike(_BAD_QUOTE))
    bad_date = ~_is_null_token(date_raw) & (
        ~date_raw.rlike(_DATE) | F.try_to_date(date_raw, "yyyy-MM-dd").isNull()
    )
    bad_int = reduce(
        lambda a, b: a | b,
        [~_is_null_token(trimmed[c]) & (~trimmed[c].rlike(_INTEGER) | trimmed[c].try_cast("int").isNull()) for c in INTEGER_FIELDS],
    )
    bad_num = reduce(
        lambda a, b: a | b,
        [~_is_null_token(trimmed[c]) & ~trimmed[c].rlike(_NUMBER) for c in NUMBER_FIELDS],
    )
    reason = (
        F.when(bad_header, "bad_header")
        .when(bad_count, "field_count")
        .when(bad_date, "bad_date")
        .when(bad_int, "bad_integer")
        .when(bad_num, "bad_number")
    )
    typed = {
        "date": F.when(~_is_null_token(date_raw), F.try_to_date(date_raw, "yyyy-MM-dd")),
        "adunit": raw["adunit"],
        **{c: F.when(~_is_null_token(trimmed[c]), trimmed[c].try_cast("int")) for c in INTEGER_FIELDS},
        **{c: F.when(~_is_null_token(trimmed[c]), trimmed[c].try_cast("double")) for c in NUMBER_FIELDS},
    }
    return data.select(
        "file_name", "line_no", "line",
        F.when(~_is_null_token(raw["upr"]), F.trim(raw["upr"], F.lit(' "'))).alias("upr_text"),
        *[typed[c].alias(c) for c in OUTPUT_COLUMNS],
        reason.alias("reason"),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *OUTPUT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def reject_summary(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )


def load_export(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse once and write accepted rows and quarantined lines in one job.

    The result is one table below ``out_dir`` partitioned by ``outcome``; the
    returned paths are its ``accepted`` and ``rejected`` partitions.  Accepted
    rows carry the typed columns; rejected lines their reason and raw text.
    """
    parsed = parse_export_lines(lines)
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    (
        parsed.select("file_name", "line_no", *OUTPUT_COLUMNS, "reason",
                      F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), outcome.alias("outcome"))
        .write.mode("errorifexists")
        .partitionBy("outcome")
        .parquet(out_dir)
    )
    return f"{out_dir}/outcome=accepted", f"{out_dir}/outcome=rejected"


def lexical_action_vocabulary(parsed: DataFrame) -> DataFrame:
    """Prices numbered by their text, in code-point order ('10.5' before '3.0').

    Over accepted lines with a price; '1.5' and '1.50' are different texts.
    """
    from pricebandit.operators.keys import number_rows

    ok = parsed.where(F.col("reason").isNull() & F.col("upr_text").isNotNull())
    counted = ok.groupBy("upr_text").agg(F.count(F.lit(1)).alias("rows"), F.first("upr").alias("upr_value"))
    return number_rows(counted, ["upr_text"], "action_id").select("upr_text", "upr_value", "action_id", "rows")
