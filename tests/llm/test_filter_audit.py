"""The audit of filter orders against a direct simulation.  All texts are made up for the tests."""

import random
import re
from itertools import permutations

import pytest

from pricebandit.llm import text_tries
from pricebandit.llm.filter_audit import audit_orders, failed_filters
from pricebandit.llm.text_tries import TextTrie, mark_copies, range_limits

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    prose = lambda n, v: " ".join(f"w{rng.randrange(v)}" for _ in range(n))
    opening = prose(400, 50)
    base = [prose(rng.randrange(1, 120), 90) for _ in range(60)] + [opening + f" {i}" for i in range(30)]
    base += [None, "", " ", "a", "ab", "A B C " * 30, "x" * 5000, "é\u00a0日本 🙂", "cost: 5$ " + prose(60, 900), "a|b"]
    return [(i, rng.choice(base)) for i in range(400)]


def failures(texts):
    first, found = {}, {}
    for i, t in sorted(texts):
        t = t or ""
        w = WORDS.findall(t)
        found[i] = "".join(
            name
            for name, fails in {
                "A": len(w) < 50,
                "B": 100 * len(set(w)) < 65 * len(w),
                "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                "D": bool(re.search(r"[#$%&*|]", t)),
                "E": first.setdefault(t, i) < i,
            }.items()
            if fails
        )
    return found


def test_trie_holds_every_text_once():
    rng = random.Random(7)
    words = ["".join(rng.choices("ab", k=rng.randrange(9))).encode() for _ in range(2000)]
    trie, least = TextTrie(), {}
    for i, w in enumerate(reversed(words)):
        least[w] = min(least.get(w, 9999), 2000 - i)
        assert trie.insert(w, 2000 - i) == least[w]
    assert sorted(trie.texts()) == sorted((w, least[w], words.count(w)) for w in set(words))


@pytest.mark.parametrize("trie_bytes", [text_tries.TRIE_BYTES, 3000])
def test_failed_filters(spark, texts, monkeypatch, trie_bytes):
    monkeypatch.setattr(text_tries, "TRIE_BYTES", trie_bytes)
    docs = spark.createDataFrame([(i, t, "x", True) for i, t in texts], "doc_id bigint, text string, before string, copied boolean").repartition(5)
    rows = failed_filters(docs).collect()
    assert {r.doc_id: "".join(f for i, f in enumerate("ABCDE") if r.fails >> i & 1) for r in rows} == failures(texts)
    assert len(rows) == len(texts) and {(r.before, r.copied) for r in rows} == {("x", True)}


def test_repeated_rows_and_missing_ids_are_no_copies(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "a"), (3, None), (4, "")], "doc_id bigint, text string")
    got = sorted(((r.doc_id or 0), r.is_copy) for r in mark_copies(docs).collect())
    assert got == [(0, False), (0, False), (1, False), (1, False), (2, True), (3, False), (4, True)]


def test_limits_reach_past_a_common_beginning(spark):
    docs = spark.createDataFrame([("same " * 40 + str(i),) for i in range(100)], "text string").coalesce(1)
    limits = range_limits(docs)
    assert 31 <= len(limits) <= 32 and all(len(x) > 200 for x in limits)


def test_orders_match_a_simulation(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["p", "q", None]), rng.randrange(8), rng.choice([True, False, None]), rng.choice([True, False, None])) for _ in range(300)]
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in audit_orders(spark.createDataFrame(rows, "part string, fails int, good boolean, toxic boolean"), "ABC").collect()}
    expected, shapley = {}, {}
    for part in ("p", "q", None):
        mine = [({f for i, f in enumerate("ABC") if m >> i & 1}, g, t) for p, m, g, t in rows if p == part]
        for order in permutations("ABC"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left_now = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                redundant = sum(f in d[0] for d in mine) - len(gone)
                expected[part or "", "".join(order), step] = [len(left_now), len(gone), redundant, sum(d[0] == {f} for d in mine), sum(bool(d[1]) for d in gone), sum(bool(d[2]) for d in gone)]
                shapley[part or "", f] = shapley.get((part or "", f), 0) + len(gone)
                left = left_now
    assert got == {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in expected.items()}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, part string, text string, good boolean, toxic boolean")
    assert audit_orders(failed_filters(none)).isEmpty()
