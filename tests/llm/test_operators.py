"""Every corpus operator against a plain count over small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from aerolytics.llm import exact_dedup, licenses, lines, linking, mixing, near_duplicates, packing, passages, personal_data, quality, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, id int, n int"


def made_up_texts():
    """Random words, copies, near copies, shared passages and odd rows; all made up."""
    pick = random.Random(5)
    some = lambda n: " ".join(pick.choice("abcdefghijklmnopqrstuvwxyz") + str(pick.randint(0, 40)) for _ in range(n))
    passage, base = some(30), some(120)
    texts = [some(60) for _ in range(5)] + [base, base, base + " ", base.replace(" ", "\t")]
    texts += [" ".join([*base.split()[:100], some(3)]), passage + " " + some(40), some(25) + "\n" + passage]
    return [*texts, some(22) + " " + " ".join(["again", "and"] * 30), None, "", "  \n", "one two", "One  two"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", "x", 1, 2) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(made_up_texts())}


@pytest.mark.parametrize("digest", ["strong", "weak"])
def test_exact_copies(docs, texts, digest):
    from pyspark.sql import functions as F

    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    # A digest of one character collides all the time.
    how = F.md5 if digest == "strong" else lambda c: F.substring(F.md5(c), 1, 1)
    for row in exact_dedup.exact_copies(docs, digest=how).collect():
        group = [i for i in bare if bare[i] == bare[row.doc_id]]
        best = min(group, key=lambda i: (-len(texts[i]), i))
        assert row[:4] == (row.doc_id, best, len(group), best == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(bare[row.doc_id].encode()).hexdigest()


def test_quality_measures(docs, texts):
    rows = {r.row.doc_id: r for r in quality.measured(docs).collect()}
    for i, text in texts.items():
        words = WORD.findall(text)
        seen = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(seen) if seen.count(w) > 1 for j in range(3)}
        assert (rows[i].quality.n_words, rows[i].quality.n_repeat_words) == (len(words), len(covered))
    assert quality.keep_good(docs).columns == docs.columns


def test_repeated_passages(docs, texts):
    seen, width = set(), 20
    found = {r.id: r for r in passages.repeated_passages(docs).withColumn("kept", passages.remaining_words()).collect()}
    for i in sorted(texts):
        words, gone = WORD.findall(texts[i]), set()
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            gone |= set(range(k, k + width)) if window in seen else set()
            seen.add(window)
        assert found[i].kept == [w for k, w in enumerate(words) if k not in gone]


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    of = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    of[a] = of[b] = min(of[a], of[b])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), of[i]) for i in sets}


def test_links_at_exactly_the_limit(spark):
    # Five shingles and four of the same: an overlap of 80 percent, whichever comes first.
    rows = []
    for i in range(0, 80, 2):
        words = [f"w{i}x{k}" for k in range(9)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:8]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(80)}


def test_long_chain_is_one_class(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b")
    assert {r[1] for r in linking.components(links).collect()} == {0}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_and_segments():
    pick = random.Random(2)
    for _ in range(3000):
        a = "".join(pick.choices("abc", k=pick.randint(3, 12)))
        b = "".join(c for c in a if pick.random() > 0.15) + pick.choice(["", "a", "bc"])
        for most in (1, 2, 3):
            near = edits(a, b) <= most
            assert lines.within(a, b, most) == near
            # A line of the characters of one edit has room for it.
            x, y = "q" * 12 * most + a, "q" * 12 * most + b
            if near and len(b) > most:
                assert lines.segment_keys(x, most) & lines.segment_keys(y, most)
            if near:
                assert sum(x.bit_count() for x in (lines.parities(a) ^ lines.parities(b)).view("uint64").tolist()) <= lines.TURNED * most


def test_keys_of_many_lines_at_once():
    # Made-up lines with digits of several scripts.
    texts = ["on 12 May a line of text", "on 13 May a line of text", "short", "\u0663 \u00b2 und l\u00e4nger als zw\u00f6lf", "on 12 May a line of test"]
    keys, many = lines.keys_of_lines(texts, 2)
    ends = np.cumsum(many)
    found = [set(keys[end - n:end].tolist()) for end, n in zip(ends, many, strict=True)]
    assert found == [lines.segment_keys(text, 2) for text in texts]
    assert found[0] & found[4] and not found[0] & found[1] and not found[2]


def test_near_lines(spark):
    long = "a line that is long enough to compare"
    rows = [(1, f"{long}\nshort"), (2, f"new words here and a few more of them\n{long}!\nshort"), (3, long), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.without_near_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: "new words here and a few more of them", 4: None}


def test_readings_stay_and_slips_go(spark):
    # Made-up readings, some of them repeated with a slip of the pen.
    texts = [f"Reading taken at station {i:04} of the river" for i in range(300)]
    slips = [t.replace("taken", "takn") for t in texts[::10]] + [t.replace("station", "statiom") + "." for t in texts[::15]]
    docs = spark.createDataFrame(list(enumerate(texts + slips)), "doc_id long, text string")
    assert {r.text for r in lines.without_near_lines(docs).collect()} == set(texts)


def test_lines_far_from_the_first_of_their_class_stay(spark):
    # Made-up lines, each one edit longer than the one before.
    texts = ["a line that is long enough " + "x" * i for i in range(9)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[6]])), "doc_id long, text string")
    assert [r.text for r in lines.without_near_lines(docs).orderBy("doc_id").collect()] == [texts[0], *texts[3:]]


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "short\n\nother\nshort"), (2, "shorn\n\nshort\nother "), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in lines.without_near_lines(docs).collect()}
    assert left == {1: "short\n\nother", 2: "shorn\n\nother "}


def test_lines_that_share_a_segment_but_differ_elsewhere(spark):
    # Made-up lines: all begin alike, and some are within two edits of another.
    pick = random.Random(4)
    texts = ["the same beginning of it " + "".join(pick.choices("abcdefgh", k=48)) for _ in range(60)]
    texts += [t[:40] + pick.choice("xyz") + t[41:] for t in texts[::3]] + [t[:-1] + "zz" for t in texts[::4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if edits(a, texts[j]) <= 2:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    kept = {r.doc_id for r in lines.without_near_lines(docs).collect()}
    assert kept == set(group) and len(kept) == 60


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.packed(docs, size=64, with_ids=True).collect()
    for i, text in texts.items():
        ids = b"".join(r.ids for r in sorted((r for r in rows if r.id == i), key=lambda r: r.piece))
        assert list(memoryview(ids).cast("I")) == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_license_statements(spark):
    rows = [(1, "x CC-BY 4.0. Licensed under the Apache License, Version 2.0"), (2, None), (3, "mit der license")]
    found = {r.doc_id: r for r in licenses.license_statements(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(p) for p in found[1].phrases] == [(1, "cc-by")]
    assert [x.label for x in found[1].found] == ["cc-by-4.0", "apache-2.0"]
    assert found[2].n_words == 0 and not found[3].found


def test_url_verdicts(spark):
    rows = [(1, "http://A.example.com/en/1?x"), (2, "http://www.example.com/en/1"), (3, None), (4, "https://casino.example.org/x/1"),
            (5, "https://plain.example.org/x/1"), (6, "no scheme")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    found = {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged_urls(pages, rules).collect()}
    assert found[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[2][2:] == ("www.example.com/en/", "allow")
    assert found[3] == ("", "", None, "allow") == found[6]
    assert found[5][3] == "allow"


def test_personal_data_patterns():
    # Made-up addresses and numbers; the card number is a public test number.
    text = "a.b@mail.example.org 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111111111111112 +1 (202) 555-0100"
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (202) 555-0100")]


def test_shortage_stays_with_siblings(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    found = {r.leaf: round(r.budget) for r in mixing.leaf_budgets(leaves, ["top", "leaf"], {}, 400 / 2010, 1).collect()}
    assert found == {"x": 10, "y": 190, "z": 200}


def test_empty_table(docs):
    from pyspark.sql import functions as F

    none = docs.limit(0)
    for found in (exact_dedup.exact_copies(none), quality.keep_good(none), passages.repeated_passages(none), near_duplicates.keep_one(none),
                  lines.without_near_lines(none), packing.packed(none), licenses.license_statements(none), personal_data.personal_spans(none),
                  mixing.mixed(none, {"site": F.col("source")}, {})):
        assert found.isEmpty()
