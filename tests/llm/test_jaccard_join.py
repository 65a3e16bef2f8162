"""Links between documents at the limit of similarity, against sets in plain Python."""

import random

from pricebandit.llm.jaccard_join import shared_shingles, verified_links


def test_links_next_to_the_limit(spark):
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(10**9)}"
    texts, pairs = {}, []
    for n in (6, 30, 200, 900):
        base = [word() for _ in range(n)]
        for end in range(8):
            # About a seventh of the words at the end differ, which is where similarity falls below the limit.
            cut = n - n // 7 + end - 4
            first = len(texts)
            texts |= {first: base, first + 1: base[:cut] + [word() for _ in range(n - cut)]}
            pairs.append((first, first + 1))
    sets = {i: {tuple(t[k : k + 5]) for k in range(len(t) - 4)} for i, t in texts.items()}
    linked = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    listed = spark.createDataFrame(pairs, "a bigint, b bigint")
    assert {tuple(r) for r in verified_links(docs, listed).collect()} == linked
    assert 0 < len(linked) < len(pairs)
    for short in (False, True):
        got = {(r.a, r.b): (r.n_a, r.n_b, r.shared) for r in shared_shingles(docs, listed, short=short).collect()}
        assert got == {(a, b): (len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a, b in pairs}
