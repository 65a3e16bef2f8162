"""The placement parser against a plain-Python statement of the depth rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebandit.functions.adunit import AD_POSITIONS, PAGE_TYPE_PREFIXES, parse_adunit_cols

PIECES = st.sampled_from(
    ["", "1", "site", "AT_list", "at_list", "BT", "AAx", "A", "Top", "top", "FEED", "feed", "sky", "right1", "Right1", " top"]
)


def expected(path):
    if path is None:
        return None, None, None
    pieces = path.split("/")[1:]
    n = len(pieces)
    if n == 5:
        return n, pieces[-2], pieces[-1]
    if 2 <= n <= 4:
        page, pos = pieces[-2], pieces[-1]
        page = page if page[:2] in PAGE_TYPE_PREFIXES else "not_available"
        pos = pos if pos.lower() in AD_POSITIONS else "not_available"
        return n, page, pos
    return n, None, None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(PIECES, min_size=0, max_size=8), min_size=60, max_size=60), st.booleans())
def test_parser_matches_rules(spark, paths, lead):
    texts = [("/" if lead else "") + "/".join(p) for p in paths] + [None, "", "/"]
    df = spark.createDataFrame([(t,) for t in texts], "adunit string")
    n, page, pos = parse_adunit_cols(F.col("adunit"))
    got = df.select("adunit", n.alias("n"), page.alias("p"), pos.alias("q")).collect()
    for r in got:
        assert (r.n, r.p, r.q) == expected(r.adunit), r.adunit
