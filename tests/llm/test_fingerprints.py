"""Fingerprints and their groups against plain counts over made-up rows."""

import random
import re

import xxhash

from aerolytics.llm.fingerprints import fingerprint, fingerprint_groups, links
from aerolytics.llm.linking import components


def plain_groups(prints, radius=3):
    """The smallest fingerprint that each one reaches, found by comparing all pairs."""
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(a ^ b).count("1") <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_of_fingerprints(spark):
    pick = random.Random(3)
    prints = {0, -1, 7, 8, 1 << 40}
    for _ in range(12):
        middle = pick.getrandbits(64) - 2**63
        for _ in range(12):
            other = middle
            for bit in pick.sample(range(63), pick.randint(0, 5)):
                other ^= 1 << bit
            prints.add(other)
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r["class"] for r in components(links(rows)).collect()}
    expected = plain_groups([p & (2**64 - 1) for p in prints])
    together = {}
    for p in prints:
        together.setdefault(expected[p & (2**64 - 1)], set()).add(found.get(p, p))
    assert all(len(x) == 1 for x in together.values()) and len(set.union(*together.values())) == len(together)
    assert len(together) < len(prints) / 2


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_texts():
    long = " ".join(str(i % 977) for i in range(150_000))
    for text in ("", None, " \n", "One", "one two", "A b C", "a b c d", "x " * 50, "Ähm É x\ty\vz w", long):
        assert fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_groups_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [(5, base), (3, base + " end"), (9, "something else entirely, made up for the test"), (None, base),
             (7, None), (2, ""), (8, "  "), (9, base), (None, "alone, made up for the test")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, fingerprint string, id int")
    rows = fingerprint_groups(docs).collect()
    got = sorted([(r.id, r.fingerprint & (2**64 - 1), r.component_id) for r in rows], key=str)
    names = {id(x): x for x in texts}
    least = lambda of: min((i for i, t in names.values() if i is not None and of(t)), default=None)
    near = lambda t: lambda u: bin(plain_fingerprint(t) ^ plain_fingerprint(u)).count("1") <= 3
    assert got == sorted([(i, plain_fingerprint(t), least(near(t))) for i, t in texts], key=str)
    assert fingerprint_groups(docs.limit(0)).count() == 0
