"""Placement paths: page type and ad position from an ad-unit path.

The path is split on '/', and the first piece is discarded (even when it is not
empty).  With n pieces left:

* n = 5: page type and position are the last two pieces, unchecked;
* n = 2..4: the page type is kept when it starts with a known prefix
  (case-sensitive), else 'not_available'; the position is kept in its original
  case when its lower-case form is a known position, else 'not_available';
* any other n: both are null.

A trailing slash leaves an empty last piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Page-type prefixes that mark a classified page.
PAGE_TYPE_PREFIXES = ["AT", "BT", "AA"]

# Known ad positions, compared in lower case.
AD_POSITIONS = [
    "left", "feed", "right", "bottom", "gallery", "top", "partnership",
    "right1", "header", "belly", "map", "mid", "bot", "img",
]

NOT_AVAILABLE = "not_available"

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def trimmed(adunit: Column) -> Column:
    """The path without white space at its ends."""
    return F.btrim(adunit, F.lit(WHITE_SPACE))


def tree_path(adunit: Column) -> Column:
    """The pieces that place an ad unit in the tree: white space at the ends and empty pieces don't count."""
    return F.filter(F.split(trimmed(adunit), "/"), lambda piece: piece != "")


def adunit_pieces(adunit: Column) -> Column:
    """Number of pieces after the first; null for a null path."""
    return F.when(adunit.isNull(), F.lit(None).cast("int")).otherwise(
        F.size(F.split(adunit, "/")) - 1
    )


def parse_adunit_cols(adunit: Column) -> tuple[Column, Column, Column]:
    """``(pieces, page_type, ad_position)`` expressions for a path column."""
    parts = F.split(adunit, "/")
    n = adunit_pieces(adunit)
    second_last = F.try_element_at(parts, F.lit(-2))
    last = F.try_element_at(parts, F.lit(-1))
    checked = n.between(2, 4)
    page_type = F.when(n == 5, second_last).when(
        checked,
        F.when(F.substring(second_last, 1, 2).isin(PAGE_TYPE_PREFIXES), second_last).otherwise(
            F.lit(NOT_AVAILABLE)
        ),
    )
    ad_position = F.when(n == 5, last).when(
        checked,
        F.when(F.lower(last).isin(AD_POSITIONS), last).otherwise(F.lit(NOT_AVAILABLE)),
    )
    return n, page_type, ad_position


def add_placement(df: DataFrame, adunit_col: str = "adunit") -> DataFrame:
    """Add ``page_type`` and ``ad_position`` parsed from ``adunit_col``."""
    _, page_type, ad_position = parse_adunit_cols(F.col(adunit_col))
    return df.withColumns({"page_type": page_type, "ad_position": ad_position})
