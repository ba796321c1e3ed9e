"""Addresses whose at sign or points are spelled out. All names, addresses and numbers are made up."""

import random

from aerolytics.llm import personal_data

ADDRESSES = ["anna at firma dot de", "anna at firma dot com", "anna(at)firma.de", "anna [at] firma [dot] de",
             "anna.b (at) mail.firma.io", "anna at firma.edu", "anna AT firma DOT fr"]


#: Made-up texts that only look like personal data.
HARMLESS = ["visit us at example.com", "we met at noon.Then we left", "ISBN 978-3-16-148410-0 in print", "ISBN 0-306-40615-2",
            "written 2019-03-04 12:30 at home", "from 04.03.2019 to 05.03.2019"]


def known_texts():
    pick = random.Random(1)
    name = lambda: "".join(pick.choices("abcdeilmnorst", k=6))
    return [f"write to {name()}.{name()}@{name()}.example.org or call +1 (202) 555-01{i:02d} now" for i in range(40)]


def test_dates_books_and_places_are_no_personal_data(spark):
    rows = list(enumerate([*known_texts(), *HARMLESS, "word " * 50_000 + "ask anna at firma dot de", None]))
    found = {r.id: r for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[40 + i].added for i in range(len(HARMLESS))] == [[]] * len(HARMLESS)
    assert [(s.kind, s.start) for s in found[46].added] == [("email", 250_004)] and found[47].base == found[47].added == []


def test_examples_are_short_whatever_the_text():
    text = "x" * 100_000 + " a.b@example.org " + "word " * 20_000 + "+1 202 555 0100"
    parts = personal_data.surroundings(text)
    assert len(parts) == 2 and "a.b@example.org" in parts[0] and "+1 202 555 0100" in parts[1] and max(map(len, parts)) < 400


def test_every_disguise_is_found(spark):
    known = known_texts()
    rows = list(enumerate(known + ADDRESSES + ["we met at noon. Then we left", "a dot on a map"]))
    found = {r.id: r for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[len(known):]:
        spans = [(s.kind, text[s.start:s.end]) for s in found[i].added]
        assert spans == ([("email", text)] if text in ADDRESSES else [])
