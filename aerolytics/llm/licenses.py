"""License statements found by ordered signature rules.

A signature is a regular expression over a text's lower-case words. Hundreds of them come
from two hand-written tables: how a license is named, and how a text says that it applies.
Others know a license by a sentence of its own text, or a short name such as "MIT" by the
list of licenses that it stands in.
A signature runs only where its keyword occurs. Where detections overlap, one that lies
inside another of the same or a higher priority is dropped, so "CC BY-NC 4.0" is not also
reported as a lesser name in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.llm.text import text_of

#: What may stand before the number of a version: "2", "v2", "v 2", "version 2".
V = "(?: version| v)?(?: | v)"
#: How a notice may go on between the name of a license and its version.
P = "(?: as published by the free software foundation)?(?: either)?"
#: label, keyword that must occur, and the license's names as words in lower case. Every name
#: of a row has its keyword as a word of its own.
LICENSES = [
    ("apache-2.0", "apache", rf"apache(?: software)?(?: license)?{V}2(?: 0|(?! [0-9] ))"),
    ("apache-1.1", "apache", rf"apache(?: software)?(?: license)?{V}1 1"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit", "mit", r"mit license"),
    ("mit", "expat", r"expat license"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|simplified bsd)(?: license)?"),
    ("bsd-2-clause", "freebsd", r"freebsd license"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|new bsd|revised bsd|modified bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("boost-1.0", "boost", rf"boost software license(?:{V}1 0)?"),
    ("mpl-2.0", "mozilla", rf"mozilla public license{V}2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{V}1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse", rf"eclipse public license{V}2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public license{V}1(?: 0)?"),
    ("cddl-1.0", "cddl", rf"cddl(?:{V}1 0)?"),
    ("artistic-2.0", "artistic", rf"artistic license(?:{V}2 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public license{P}{V}2(?: 0)?"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public license{P}{V}3(?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{V}2(?: 0)?"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{V}3(?: 0)?"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2(?: 0)?"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license{P}{V}2(?: 1)?"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license{P}{V}3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{V}2(?: 1)?"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl{V}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", r"(?:gnu )?lgplv2(?: 1)?"),
    ("lgpl-3.0", "lgplv3", r"(?:gnu )?lgplv3(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license(?:{P}{V}3(?: 0)?)?"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl(?:{V}3(?: 0)?)?"),
    ("agpl-3.0", "agplv3", r"(?:gnu )?agplv3(?: 0)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("cc-by-sa-4.0", "cc", r"cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc", r"cc by sa 3 0"),
    ("cc-by-nc-4.0", "cc", r"cc by nc 4 0"),
    ("cc-by-nc-3.0", "cc", r"cc by nc 3 0"),
    ("cc-by-nd-4.0", "cc", r"cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd 4 0"),
    ("cc-by-sa", "cc", r"cc by sa"),
    ("cc-by-nc", "cc", r"cc by nc"),
    ("cc-by-nd", "cc", r"cc by nd"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial"),
    ("cc-by", "creative", r"creative commons attribution"),
    ("odbl-1.0", "odbl", r"odbl(?: 1 0)?"),
    ("ofl-1.1", "sil", rf"sil open font license(?:{V}1 1)?"),
    ("public-domain", "domain", r"public domain"),
]
#: Sentences by which a license's own text is known, with the label and a keyword as above.
BSD = r"redistribution and use in source and binary forms with or without modification are permitted"
ENDORSE = r"(?: [^ ]+){20,160}? may be used to endorse or promote products"
TEXTS = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost-1.0", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3-clause", "redistribution", BSD + ENDORSE),
    ("bsd-2-clause", "redistribution", f"{BSD}(?!{ENDORSE})"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
]
#: Names too short to count anywhere. They count in a list of licenses that a text applies,
#: as in "licensed under the MIT and BSD licenses", and beside a license with its version.
SHORT = {"mit": "mit", "isc": "isc", "zlib": "zlib", "bsd": "bsd(?! [23] clause)"}
LISTED = r"(?: (?:the|an?|both|either|terms|of|or|and|licen[cs]es?|clause|only|later|v?[0-9]|apache|mit|bsd|isc|zlib|l?gpl|mpl))?" * 9
APPLIED = rf"(?: (?:licen[cs]ed|released|distributed|published|available|provided) under| license identifier){LISTED}"
VERSIONED = r"(?:apache 2 0|[al]?gpl [23] [01]|mpl 2 0|bsd [23] clause)"
#: How a text applies a license, its priority from 0 to 2 and how sure the statement is.
STATEMENTS = [
    (r"(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the |an? )?(?:terms of (?:the )?)?{}", 2, 1.0),
    (r"spdx license identifier {}", 2, 1.0),
    (r"(?:subject to|governed by|covered by) (?:the |an? )?(?:terms of (?:the )?)?{}", 1, 0.9),
    (r"(?:dedicated to|placed in|in) the {}", 1, 0.7),
    (r"{}", 0, 0.5),
]
#: Phrases that always count, wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Words of which a text must hold one for a signature to be tried.
KEYWORDS = sorted({keyword for _, keyword, _ in LICENSES + TEXTS} | set(SHORT))
#: A text without any of these words holds no license statement and no phrase.
HINTS = sorted({*KEYWORDS, *(max(phrase.split(), key=len) for phrase in PHRASES)})


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _signatures() -> Column:
    """Every signature: its keyword, expression, label, priority and how sure it is."""
    named = [(keyword, form.format(name), label, priority, sure)
             for label, keyword, name in LICENSES for form, priority, sure in STATEMENTS]
    texts = [(keyword, text, label, 2, 1.0) for label, keyword, text in TEXTS]
    # What stands before is looked at only where the short name itself was found.
    short = [(word, rf"{name}(?:(?<=(?:{APPLIED}| {VERSIONED} or) {word})|(?= or {VERSIONED}))", word, 2, 0.9)
             for word, name in SHORT.items()]
    return F.array(*[
        F.struct(F.lit(keyword).alias("keyword"), F.lit(f" {pattern}(?= )").alias("pattern"),
                 F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(sure).alias("sure"))
        for keyword, pattern, label, priority, sure in [*named, *texts, *short]])


def _n_words(part: Column) -> Column:
    """Words in a part of the joined text, in which a space stands before every word."""
    return F.char_length(part) - F.char_length(F.replace(part, F.lit(" ")))


def _places(text: Column, pattern: Column) -> Column:
    """``start`` and ``end`` in words of every match of ``pattern`` in the joined text."""
    between = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    place = "array<struct<start:int,end:int>>"

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + _n_words(x["gap"])
        end = start + _n_words(x["match"])
        # The last gap has no match after it.
        return F.when(x["match"].isNull(), acc).otherwise(F.struct(
            end.alias("at"),
            F.concat(acc["found"], F.array(F.struct(start.alias("start"), end.alias("end")))).alias("found")))

    return F.aggregate(between, F.struct(F.lit(0).alias("at"), F.array().cast(place).alias("found")), step,
                       lambda acc: acc["found"])


def _undominated(found: Column) -> Column:
    """``found`` without detections inside another of the same or a higher priority.

    In order of start, then of falling end and priority, whatever contains a detection
    comes before it. ``reach`` holds the furthest end so far for each least priority.
    """
    start = F.struct(F.array(F.lit(0), F.lit(0), F.lit(0)).alias("reach"),
                     F.filter(found, lambda x: F.lit(False)).alias("stay"))

    def step(acc: Column, x: Column) -> Column:
        end = -x["minus_end"]
        inside = F.get(acc["reach"], -x["minus_priority"]) >= end
        return F.struct(
            F.transform(acc["reach"], lambda r, p: F.when(p <= -x["minus_priority"], F.greatest(r, end)).otherwise(r)).alias("reach"),
            F.when(inside, acc["stay"]).otherwise(F.concat(acc["stay"], F.array(x))).alias("stay"))

    return F.aggregate(F.sort_array(found), start, step, lambda acc: acc["stay"])


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the license statements of its whole text.

    ``n_words`` counts the words, runs of letters, digits and characters beyond ASCII.
    ``phrases`` lists every place of the fixed phrases and ``found`` the detections that
    remain: ``label``, ``start``, ``minus_end``, ``minus_priority`` and ``sure``, counted in
    words from 0. A missing or empty text has no words and empty lists. Each row is judged
    by itself, so repeated rows and ids repeat their result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.lower(text_of(text_col)).alias("text")).select(
        "id", F.array_remove(F.split("text", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "").alias("words"))
    rows = rows.select("id", F.size("words").cast("long").alias("n_words"), F.when(
        F.arrays_overlap("words", _strings(HINTS)), F.struct(
            F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("text"),
            F.array_intersect("words", _strings(KEYWORDS)).alias("keywords"))).alias("hit"))
    text = F.col("hit.text")

    def phrase_places(phrase: str) -> Column:
        return F.transform(_places(text, F.lit(f" {phrase}(?= )")), lambda p: F.struct(
            p["start"].alias("start"), F.lit(PHRASES[phrase]).alias("label")))

    phrases = F.concat(*map(phrase_places, PHRASES))
    usable = F.filter(_signatures(), lambda s: F.array_contains("hit.keywords", s["keyword"]))
    found = F.flatten(F.transform(usable, lambda s: F.transform(_places(text, s["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), (-p["end"]).alias("minus_end"), (-s["priority"]).alias("minus_priority"),
        s["label"].alias("label"), s["sure"].alias("sure")))))
    some = F.col("hit").isNotNull()
    return (rows.withColumns({"phrases": F.when(some, phrases), "raw": F.when(some, found)})
            .select(F.col("id").alias(id_col), "n_words",
                    F.coalesce("phrases", F.array().cast("array<struct<start:int,label:string>>")).alias("phrases"),
                    F.when(F.size("raw") > 0, _undominated(F.col("raw"))).alias("found")))
