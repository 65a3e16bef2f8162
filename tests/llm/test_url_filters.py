"""URL rules against a plain reading of them.  All URLs are made up for the tests."""

from pyspark.sql import functions as F

from pricebandit.llm.url_filters import judge_urls, mine_rules, url_tokens

ODD = [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("https://net", "net", "", None),
    ("https://internet/", "internet", "/", None),
    ("https://example.com#/de/", "example.com", "", None),
    ("x://y.example.com/de/z://q.org/fr/", "y.example.com", "/de/z://q.org/fr/", "example.com/de/"),
    ("a b\n://org/fr/\nü#", "org", "/fr/\nü", "org/fr/"),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]
BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def test_rules_of_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, (u, *_) in enumerate(ODD * 2)], "page_id int, url string, learned_not string").withColumn("host", F.lit("old"))
    got = {r.page_id: (r.url, r.host, r.path, r.rule) for r in judge_urls(pages, BLOCK, ALLOW).collect()}
    assert got == dict(enumerate(ODD * 2))


def test_unlisted_urls_follow_what_listed_ones_share(spark):
    listed = [f"http://s{i}.bad.net/{'pills' if i % 2 else 'casino'}/{i}.html" for i in range(40)] + [f"http://t{i}.fine.org/fr/news/{i}" for i in range(40)]
    free = {"http://new.com/pills/77.html": "block", "http://new.com/fr/9": "allow", "http://new.com/other": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*listed, *free, *free]], "url string")
    got = {r.url: r.verdict for r in judge_urls(pages, BLOCK, ALLOW).collect()}
    assert {u: got[u] for u in free} == free
    assert all(got[u] == ("block" if ".net/" in u else "allow") for u in listed)


def test_mined_rules_match_counting(spark):
    urls = [(f"http://{'www' if i % 3 else 'm'}.h{i % 4}.com/{'a' if i % 5 else 'b'}/{i}", "block" if i % 4 < 2 and i % 5 else "allow") for i in range(120)]
    labelled = spark.createDataFrame(urls, "url string, verdict string")
    tokens = {r.url: (set(r.t), r.verdict) for r in labelled.select("url", "verdict", url_tokens(F.col("url")).alias("t")).collect()}
    rules = mine_rules(labelled, 0.05, 0.9).collect()
    assert rules and len({(frozenset(r.tokens), r.verdict) for r in rules}) == len(rules)
    for r in rules:
        fitting = [v for t, v in tokens.values() if set(r.tokens) <= t]
        share = fitting.count(r.verdict) / len(fitting)
        assert share >= 0.9 and abs(share - r.confidence) < 1e-9 and fitting.count(r.verdict) >= 0.05 * len(urls) and r.token in r.tokens
        assert not any(set(s.tokens) < set(r.tokens) and s.verdict == r.verdict and s.confidence >= r.confidence for s in rules)


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), BLOCK, ALLOW).isEmpty()


def test_native(spark, odd_dir):
    from pricebandit.llm.queries import url_verdicts

    out = url_verdicts(spark, odd_dir)
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
