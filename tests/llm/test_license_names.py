"""Common ways to name a license, each in a text that says nothing else."""

from aerolytics.llm import licenses

NAMES = {
    "Provided under Apache 2.0": "apache-2.0", "available under the BSD 3-clause": "bsd-3-clause", "Expat License": "mit",
    "FreeBSD license": "bsd-2-clause", "Licensed under the GPL v3": "gpl-3.0", "GPLv3": "gpl-3.0", "GNU GPL": "gpl",
    "Apache License v2.0": "apache-2.0", "GNU Lesser General Public License": "lgpl", "LGPLv2.1": "lgpl-2.1",
    "GNU Affero General Public License v3": "agpl-3.0", "Mozilla Public License v2.0": "mpl-2.0",
    "the Apache 2.4 server": None, "runs on FreeBSD": None}


def test_names_are_found_alone(spark):
    docs = spark.createDataFrame(list(enumerate(NAMES)), "doc_id long, text string")
    found = {r.doc_id: [x.label for x in r.found or []] for r in licenses.license_statements(docs).collect()}
    assert {text: found[i] for i, text in enumerate(NAMES)} == {text: [label] if label else [] for text, label in NAMES.items()}


FILLER = " Redistributions of source code must keep this notice and the list of conditions that follows it here today."
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:" + FILLER
STATEMENTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": {"mit"},
    BSD: {"bsd-2-clause"},
    BSD + " Neither the name of the owner nor others may be used to endorse or promote products": {"bsd-3-clause"},
    "SPDX-License-Identifier: MIT": {"mit"}, "Apache-2.0 OR MIT": {"apache-2.0", "mit"}, "MIT OR Apache-2.0": {"apache-2.0", "mit"},
    "licensed under the MIT and BSD licenses": {"mit", "bsd"}, "licensed under CC BY-SA": {"cc-by-sa"},
    "the GNU General Public License as published by the Free Software Foundation; either version 3 of the License": {"gpl-3.0"},
    "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": {"lgpl-2.1"},
    "she studied at MIT or Harvard": set(), "a zlib stream": set(), "released under pressure, MIT said": set()}


def test_statements_and_license_texts(spark):
    docs = spark.createDataFrame(list(enumerate(STATEMENTS)), "doc_id long, text string")
    found = {r.doc_id: {x.label for x in r.found or []} for r in licenses.license_statements(docs).collect()}
    assert {text: found[i] for i, text in enumerate(STATEMENTS)} == STATEMENTS


def test_names_have_their_keyword():
    for _, keyword, name in licenses.LICENSES:
        assert keyword in name and keyword in licenses.HINTS
