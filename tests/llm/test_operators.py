"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy.

All texts here are made up for the tests; the personal values among them belong to nobody.
"""

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from pricebandit.llm import byte_bpe, pseudonyms, token_store
from pricebandit.llm.decontamination import find_leaks
from pricebandit.llm.jaccard_join import jaccard_components
from pricebandit.llm.language_id import best_paths, identify_language, train_languages
from pricebandit.llm.line_frequency import apply_quality_rules
from pricebandit.llm.line_templates import drop_recurring_lines, lines_as_tokens
from pricebandit.llm.substring_dedup import remove_repeated_passages
from pricebandit.llm.toxicity import toxicity_score, train_toxicity
from pricebandit.session import fresh_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "   ", "one", "A b\n\n c", "x" * 3000, "é 日本 🙂 12", "a  b \n c\t", "<|endoftext|> it's we'LL"]


def prose(rng, n, vocabulary=300):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with exact copies, near copies, a shared passage, and odd ones."""
    rng = random.Random(5)
    base = [prose(rng, rng.randrange(20, 200)) for _ in range(25)]
    passage = prose(rng, 60)
    near = [re.sub(r"w1\b", "v", t, count=2) + " end" for t in base[:8]]
    shared = [f"{prose(rng, 30)}\n{passage} {prose(rng, 9)}" for _ in range(6)]
    return list(enumerate([*base, *base[:5], *near, *shared, *ODD, prose(rng, 20000)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "clash", 1.5) for i, t in texts], "doc_id bigint, text string, n_dropped string, score double").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, host string, label int, lang string")


def test_repeated_passages(docs, texts):
    words = {i: WORDS.findall(t or "") for i, t in texts}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for row in remove_repeated_passages(docs).collect():
        w = words[row.doc_id]
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < row.doc_id for j in range(k, k + 50)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.text == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_overfull_sketch_changes_nothing(docs):
    assert set(remove_repeated_passages(docs, row_bits=15).collect()) == set(remove_repeated_passages(docs).collect())


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts:
        w = WORDS.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    label = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                    label[i] = label[j] = min(label[i], label[j])
        if all(label[label[i]] == label[i] for i in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert any(c != i for i, (_, c) in got.items())


def fuzz():
    rng = random.Random(1)
    alphabet = [" ", "\n", "\t", "a", "B", "é", "'s", "'LL", "1", "!", "|", "́", " ", "\x1c", "日", "²", "<|endoftext|>", "\r", "ß", "İ"]
    return [t or "" for t in ODD] + ["".join(rng.choices(alphabet, k=rng.randrange(1, 14))) for _ in range(3000)]


def test_byte_bpe_equals_tiktoken():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encode = byte_bpe.text_encoder(byte_bpe.sentencepiece_model(tokens))
    assert encode(pa.array(fuzz())).to_pylist() == [expected.encode_ordinary(t) for t in fuzz()]


def test_byte_bpe_round_trip(spark, docs):
    bpe = byte_bpe.ByteBpe(spark)
    rows = docs.select("text", bpe.encode("text").alias("ids")).select("text", bpe.decode("ids").alias("back")).collect()
    assert all(bytes(r.back) == (r.text or "").encode() for r in rows)
    both = docs.select("text", bpe.encode("text").alias("ids"), bpe.round_trip("text").alias("done")).collect()
    assert all(r.done.ids == r.ids and bytes(r.done.decoded) == (r.text or "").encode() for r in both)


def test_word_bpe_equals_tokenizer():
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    assert token_store.word_bpe()(pa.array(fuzz())).to_pylist() == [whole.encode(t, add_special_tokens=False).ids for t in fuzz()]


def test_token_files(spark, docs, texts):
    path = fresh_dir(spark, "test_tokens")
    token_store.write_tokens(docs, path, token_store.word_bpe(), segment_ids=500)
    ids = [x + [2] for x in token_store.word_bpe()(pa.array([t for _, t in texts])).to_pylist()]
    starts = np.cumsum([0] + [len(x) for x in ids])
    got = sorted((r.doc_id, r.start, r.n_tokens) for r in token_store.read_documents(spark, path).collect())
    assert got == [(i, starts[i], len(ids[i])) for i, _ in texts]
    flat = [i for x in ids for i in x]
    wanted = spark.range(0, len(flat) + 99, 101).withColumnRenamed("id", "position")
    assert {r.position: r.id for r in token_store.tokens_at(spark, path, wanted).collect()} == {k: flat[k] for k in range(0, len(flat), 101)}


def test_packed_ids_of_any_size():
    ids = np.random.default_rng(0).integers(0, 1 << 31, 5000) >> np.random.default_rng(1).integers(0, 31, 5000)
    places = np.random.default_rng(2).permutation(5000)
    assert (token_store.take(token_store.pack(ids), places) == ids[places]).all()


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(3)
    rows = [(prose(rng, 60) + (" you horrid blighter " + prose(rng, 20) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    model = train_toxicity(spark.createDataFrame(rows[:400] + [(None, 0), ("x", None)], "text string, label int"))
    held = spark.createDataFrame(rows[400:], "text string, label int")
    assert held.where((toxicity_score(held, model)("text") >= 0.5).cast("int") != F.col("label")).count() <= 4
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity_score(odd, train_toxicity(none))("text")).collect())


def test_toxicity_model_is_the_same_however_examples_are_partitioned(spark):
    rng = random.Random(12)
    rows = [(prose(rng, 30) + (" größter Blödsinn" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    one, other = (train_toxicity(spark.createDataFrame(r, "text string, label int").repartition(n), max_examples=100) for r, n in ((rows, 2), (rows[::-1], 5)))
    assert one.bias == other.bias and (one.weight == other.weight).all()


def test_language_spans(spark, none):
    rng = random.Random(4)
    make = {"aa": lambda n: " ".join(rng.choice(["the", "thing", "with", "that", "wh"]) for _ in range(n)), "bb": lambda n: " ".join(rng.choice(["größe", "und", "der", "zug", "ich"]) for _ in range(n)), "cc": lambda n: " ".join(rng.choice(["это", "мир", "дом"]) for _ in range(n))}
    model = train_languages(spark.createDataFrame([(make[k](40), k) for k in make for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    mixed = make["aa"](30) + " " + make["cc"](12) + " " + make["bb"](20)
    odd = spark.createDataFrame([(mixed,), (None,), ("12 !?",), ("",), (make["cc"](5),)], "text string")
    got = [r[0] for r in odd.coalesce(1).select(identify_language(odd, model)("text")).collect()]
    assert [(s.lang, s.n_words) for s in got[0].spans] == [("aa", 30), ("cc", 12), ("bb", 20)]
    assert [g.lang for g in got] == ["aa", "und", "und", "und", "cc"]
    digits_and_letters = odd.sparkSession.createDataFrame([("\u0663\u0664\u0665",), ("\uff71\uff72\uff73",)], "text string").coalesce(1)
    assert [r[0].lang == "und" for r in digits_and_letters.select(identify_language(odd, model)("text")).collect()] == [True, False]
    assert odd.select(identify_language(odd, train_languages(none))("text")).count() == 5


def test_best_path_beats_all_others():
    rng = np.random.default_rng(2)
    for _ in range(40):
        scores = rng.normal(size=(6, 3)).astype(np.float32) * 3
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
        assert value(best_paths(scores, np.array([0, 6]), 2.5)) > max(map(value, product(range(3), repeat=6))) - 1e-4


def test_quality_counts_and_frequent_lines(spark):
    rng = random.Random(6)
    notice = "Cookies help us to serve this page number"
    # Digits don't tell lines apart, so the words of these need letters.
    letters = lambda n: prose(rng, n).translate(str.maketrans("0123456789", "abcdefghij"))
    rows = [(i, "h", f"{letters(40)}\n{notice} {i}\n{letters(18)}") for i in range(30)]
    rows += [(100 + i, "h", f"{notice} {i}\n" * 4) for i in range(2)] + [(200 + i, None, t) for i, t in enumerate(ODD)]
    for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, host string, text string")).collect():
        text = {i: t or "" for i, _, t in rows}[r.doc_id]
        w, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        runs = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        again = {j for k, x in enumerate(runs) if runs.count(x) > 1 for j in range(k, k + 8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert notice not in r.text or r.doc_id >= 200
        assert r.n_words_left == len(WORDS.findall(r.text))
        assert r.kept == (r.doc_id < 100 and not r.base_failed)


def test_frequent_lines_of_a_large_host(spark):
    rng = random.Random(10)
    letters = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = "Cookies help us to serve this page"
    rows = [(i, host, letters(30) + (f"\n{notice}" if i < n else "")) for host, size, n in (("small", 20, 5), ("large", 400, 5), ("rare", 20, 4), (None, 20, 5)) for i in range(size)]
    judged = apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, host string, text string"))
    assert [r.text.count(notice) for r in judged.where(F.col("text").contains(notice)).collect()] == [1] * 4
    assert judged.where("n_words_left < n_words").count() == 15


def test_template_lines(spark, docs):
    rng = random.Random(7)
    rows = [(i, f"{prose(rng, 12)}\nPosted by user{i} on day {i} of the month in spring") for i in range(15)] + [(None, "Posted by user1 on day 3 of the month in spring")]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [i for i in got if i is not None and "Posted" in got[i].text] == [0] and "Posted" in got[None].text
    assert all(got[i].text.split("\n")[0] == t.split("\n")[0] for i, t in rows)
    same = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert same == {r.doc_id: r.text for r in docs.collect()}


@pytest.mark.parametrize("size", [30, 200, 2000, 10000])
def test_template_with_common_values_at_any_corpus_size(spark, size):
    rng = random.Random(size)
    word = lambda n: "".join(chr(97 + int(d)) for d in str(n))
    rows = [(i, f"This article was first written by {word(rng.randrange(50))} for readers in {word(rng.randrange(50))}") for i in range(size)]
    # Few values are common enough to be part of a template, and some of their combinations are rare.
    rows += [(size + i, f"The weather on this day was {rng.choice('abc')} in the north and {rng.choice('abc')} in the south") for i in range(30)]
    kept = [r.doc_id for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).where("n_dropped = 0").collect()]
    assert [i for i in kept if i < size] == [0] and len(kept) <= 1 + 3


def test_short_template_lines(spark):
    lines = ["Page {0} of 12", "Home", "Read more", "{0}", "{0} 7"]
    rows = [(i, "\n".join(lines).format(i)) for i in range(12)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    # Nothing is fixed in lines of numbers only.
    assert got == {i: t if i == 0 else f"{i}\n{i} 7" for i, t in rows}


def test_template_with_a_field_among_the_leading_tokens(spark):
    rng = random.Random(11)
    names = ["".join(rng.choices("abcdefgh", k=6)).title() for _ in range(50)]
    # The last two lines differ in more than one place, or have too few words around the field.
    lines = ["Posted by {0} on Monday", "{0} wrote this for our readers", "See {0} for all the details", "by {0}", "A {0} {0} {1} {1} day"]
    rows = [(i, "\n".join(lines).format(names[i % 50], rng.choice(names))) for i in range(300)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[0] == rows[0][1]
    assert all("Posted" not in t and "wrote" not in t and "See" not in t for i, t in got.items() if i)
    assert all(t.endswith(" day") for t in got.values())


def test_leaks_with_other_names_at_the_beginning_of_sentences(spark):
    item = "{0} has a garden behind the old house. {1} brings 12 apples from the market there. {0} eats some of them with bread and cheese. {2} asks how many of them are left now."
    bench = spark.createDataFrame([(7, item.format("Anna", "Peter", "Maria"))], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, item.format("Otto", "Clara", "Bruno")), (2, "Otto has a garden behind the new school. Clara brings 12 friends from the village there.")], "doc_id bigint, text string")
    assert [(r.doc_id, r.share) for r in find_leaks(docs, bench).collect()] == [(1, 1.0)]


def test_leaks_with_other_numbers_and_names(spark):
    item = "a train leaves at 12 and runs for 40 km before 12 guards board it with Anna near the river bridge"
    other = item.replace("12", "17").replace("40", "55").replace("Anna", "Otto")
    mixed = other.replace("17 guards", "18 guards")
    rng = random.Random(8)
    rows = [(1, prose(rng, 30) + " " + item), (2, other + ". " + prose(rng, 30)), (3, mixed), (4, prose(rng, 80)), (5, item), (5, item), (None, item), *[(10 + i, t) for i, t in enumerate(ODD)]]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7), (5, 7)]


def test_leak_whose_slots_get_the_same_value(spark):
    item = "a child has 3 apples and 5 pears in a basket and gives all of them to a friend"
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, item.replace("3", "4").replace("5", "4"))], "doc_id bigint, text string")
    assert [r.doc_id for r in find_leaks(docs, bench).collect()] == [1]


def test_leaks_with_words_put_in_or_left_out(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(59)]
    longer, shorter = [*words[:29], "really", *words[29:]], words[:29] + words[30:]
    apart = words[:25] + ["".join(rng.choices("klmnop", k=6)) for _ in range(200)] + words[25:50]
    rows = [(i, " ".join(w)) for i, w in enumerate([longer, shorter, longer + longer, words[:25], apart])]
    bench = spark.createDataFrame([(7, " ".join(words))], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), bench).collect()
    assert {r.doc_id: round(r.share * 52) for r in found} == {0: 45, 1: 44, 2: 45}


def test_pseudonyms_keep_format_and_links(spark, docs):
    key = hashlib.sha256(b"k").digest()
    text = "pay 4111 1111 1111 1111 or 4111111111111111 on 2021-02-28, 30.02.2021, from 10.0.0.7 or 999.1.1.1 by a.b1@mail.example, call +1 (499) 555-6503; 42 of 1000"
    new, kinds = pseudonyms.pseudonymise_text(text, key)
    assert kinds == ["card", "card", "date", "ip", "email", "phone"] and len(new.split()) == len(text.split())
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", new)
    assert cards[0].replace(" ", "") == cards[1] and pseudonyms.luhn_digit(cards[1][:-1]) == cards[1][-1]
    assert "30.02.2021" in new and "999.1.1.1" in new and "42 of 1000" in new and "555-6503" not in new
    for size in (1, 2, 10, 97, 1000):
        assert sorted(pseudonyms.permute(x, size, key, "t") for x in range(size)) == list(range(size))
    done = docs.select("text", pseudonyms.pseudonymise("k")("text").alias("p")).collect()
    assert all(r.p.text == r.text for r in done)


def test_pseudonyms_of_validated_numbers_only():
    """The numbers are made up or taken from public format examples."""
    key = hashlib.sha256(b"k").digest()
    text = "DE89 3704 0044 0532 0130 00, DE89370400440532013000, GB82WEST12345698765432; 123-45-6789; 0171 2345678"
    new, kinds = pseudonyms.pseudonymise_text(text, key)
    spaced, joined, british = new.split(";")[0].split(", ")
    assert kinds == ["iban", "iban", "iban", "social", "phone"] and spaced.replace(" ", "") == joined != text.split(", ")[1]
    assert british.startswith("GB") and british[4:8] == "WEST"
    for iban in (joined, british):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert new.split("; ")[2][0] == "0"
    unchanged = "1700000000123 4111111111111112 DE88370400440532013000 666-45-6789 123-00-6789"
    assert pseudonyms.pseudonymise_text(unchanged, key) == (unchanged, [])


def test_different_values_never_share_a_pseudonym():
    key = hashlib.sha256(b"k").digest()
    social = [f"{a:03}-{g:02}-{s:04}" for a in (1, 665, 667, 899) for g in (1, 99) for s in range(1, 200)]
    phones = [f"{a} 555-{n:04}" for a in ("(020)", "(499)") for n in range(300)]
    cards = [f"{n}{pseudonyms.luhn_digit(str(n))}" for n in range(411111111111000, 411111111111300)]
    for values in (social, phones, cards):
        new = [pseudonyms.pseudonymise_text(v, key) for v in values]
        assert all(len(kinds) == 1 for _, kinds in new) and len({t for t, _ in new}) == len(values)


def test_empty_tables(spark, none):
    assert remove_repeated_passages(none).count() == jaccard_components(none).count() == drop_recurring_lines(none).count() == apply_quality_rules(none).count() == 0
    assert find_leaks(none, spark.createDataFrame([(1, "a b")], "item_id bigint, text string")).count() == 0
    path = fresh_dir(spark, "test_tokens")
    token_store.write_tokens(none, path, token_store.word_bpe())
    assert token_store.read_documents(spark, path).count() == 0


def test_tokens_with_digits_are_wild(spark):
    texts = ["Page 3 of 12\n\n a1 1a\tx9y é7 é \r\n7", "no digits here", "", " 5", "x" * 5000 + "1 end"]
    want = [[["<*>" if re.search("[0-9]", w) else w for w in WORDS.findall(line)] for line in text.split("\n")] for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert [r.got for r in docs.select("id", lines_as_tokens(F.col("text")).alias("got")).orderBy("id").collect()] == want
