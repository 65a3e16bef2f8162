"""JSON text for doubles: shortest round-trip digits, always with a decimal point.

Spark renders doubles in Java's notation, which switches to an exponent below
1e-3 and from 1e7 up (``1.0E-4``).  The schedule format wants plain decimals
(``0.0001``), so the exponent form is expanded with string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_number(x: Column) -> Column:
    s = x.cast("string")
    has_exp = F.instr(s, "E") > 0
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = F.startswith(mantissa, F.lit("-"))
    unsigned = F.regexp_replace(mantissa, "^-", "")
    int_part = F.substring_index(unsigned, ".", 1)
    frac_part = F.when(F.instr(unsigned, ".") > 0, F.substring_index(unsigned, ".", -1)).otherwise(F.lit(""))
    raw_digits = F.regexp_replace(F.concat(int_part, frac_part), "0+$", "")
    digits = F.when(raw_digits == "", F.lit("0")).otherwise(raw_digits)
    point = F.length(int_part) + exponent
    n = F.length(digits)
    expanded = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, F.lit(10**6))))
    )
    plain = F.when(negative, F.concat(F.lit("-"), expanded)).otherwise(expanded)
    return F.when(x.isNull(), F.lit("null")).when(has_exp, plain).otherwise(s)


def json_string(s: Column) -> Column:
    """A JSON string literal (quotes and escapes) for a string column."""
    text = F.to_json(F.array(s))
    return text.substr(F.lit(2), F.char_length(text) - 2)
