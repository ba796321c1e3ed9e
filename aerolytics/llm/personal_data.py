"""Personal data: exact patterns, and a semi-Markov random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual
forms. A semi-Markov conditional random field then reads the text around digits, at signs
and spelled-out ones. It scores whole candidate spans, not single words: how many digits,
how they are grouped, what stands before. Dynamic programming over spans of bounded length
picks boundaries and kinds together. Spans that it adds never replace those of a pattern.

Most texts have no digit or at sign. Spark sets those aside before any Python runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.llm.text import text_of

KINDS = ("email", "ip", "card", "phone")
#: Parts of a span at most.
LONGEST = 19
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_PART = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
_AT = r"(?: [Aa][Tt] | ?\([Aa][Tt]\) ?| ?\[[Aa][Tt]\] ?)"
_DOT = r"(?:\.| [Dd][Oo][Tt] | ?\([Dd][Oo][Tt]\) ?| ?\[[Dd][Oo][Tt]\] ?)"
_SPELLED = r" [Dd][Oo][Tt] [A-Za-z]{2,4}(?![A-Za-z0-9])"
_LABEL = r"[^\s.,;:()\[\]@]+"
#: An address from its spelled-out at sign on, in a form that Python and Spark read alike.
DISGUISED = rf"{_AT}(?:{_LABEL}{_DOT})+[A-Za-z]{{2,4}}(?![A-Za-z0-9])"
_DISGUISED, _WHOLE = re.compile(DISGUISED), re.compile(rf"{_LABEL}(?:{_DOT}{_LABEL})*{DISGUISED}")
#: Where a text may hold personal data that no pattern describes.
_HINT = re.compile(rf"@|(?<![\w.+-])\(?[0-9][0-9 ().-]{{6,}}[0-9](?![\w-])|{DISGUISED}|{_SPELLED}")
#: Words that stand before "at" without being anyone's name, as in "visit us at example.com".
NO_NAMES = frozenset("us me it them him her you we they met visit here available online look is are was be "
                     "found out now again more live only sold store shop office".split())
#: A new sentence after a plain point, as in "we met at noon.Then".
_SENTENCE = re.compile(r"[^\s.]\.[A-Z][a-z]")
#: Numbers that look like a phone number or an address but are dates, times or book numbers.
_DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}[-./][0-9]{1,2}[-./][0-9]{1,2}|[0-9]{1,2}[-./][0-9]{1,2}[-./](?:19|20)[0-9]{2})(?![0-9])")
_BOOK = re.compile(r"97[89][0-9]{10}")
_BOOK_AHEAD = re.compile(r"is[bs]n\W*(?:1[03]\W*)?[0-9 -]*$")
#: Characters kept on both sides of a find from which the model learns.
AROUND = 60

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The spans that fit a pattern and its check, by kind and then by start."""
    found: list[Span] = []
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append(("email", start, last))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _features(text: str, parts: list[tuple[int, int]], i: int, j: int) -> np.ndarray:
    """What the parts from ``i`` to before ``j`` look like as one span."""
    start, end = parts[i][0], parts[j - 1][1]
    span, before = text[start:end], text[max(0, start - 12):start].lower()
    digits = _NOT_DIGIT.sub("", span)
    n, groups = len(digits), [p for p in _NOT_DIGIT.split(span) if p]
    letters = sum(c.isalpha() for c in span)
    low = span.lower()
    inside = i == 0 or parts[i - 1][1] < start or not text[start - 1].isalnum()
    closed = end == len(text) or not (text[end].isalnum() or text[end] in "-." and text[end + 1:end + 2].isdigit())
    numeric = not letters and n > 0 and span[-1].isdigit() and (span[0].isdigit() or span[0] in "+(")
    at = "@" in span or " at " in low or "(at)" in low or "[at]" in low
    return np.array([
        1.0, inside and closed, numeric, numeric and 9 <= n <= 12, numeric and 16 <= n <= 19,
        numeric and 16 <= n <= 19 and luhn(digits), numeric and len(groups) == 4 and all(int(g[:6]) < 256 for g in groups),
        numeric and 3 <= len(groups) <= 5 and 9 <= n <= 13 and len(groups[-1]) >= 3, span[0] in "+(" and numeric,
        bool(re.search(r"(?:tel|phone|call|mobile|fax)\W*$", before)), bool(re.search(r"(?:card|visa|iban)\W*$", before)),
        at and letters > 4 and span[0].isalnum() and span[-1].isalpha(),
        at and bool(re.search(r"(?:\.| dot |\(dot\)|\[dot\])\s*[a-z]{2,4}$", low)), low.count(" ") > 4,
        span.count(".") == 3 and numeric, (j - i) / LONGEST], float)


def _possible(span: str) -> bool:
    """Whether a span could be of any kind at all.

    A number needs groups, or the length and check digit of a card: a bare row of digits is
    as likely an order number.
    """
    if len(span) < 7 or not (span[0].isalnum() or span[0] in "+("):
        return False
    if any(c.isalpha() for c in span):
        plain = _WHOLE.fullmatch(span) and " dot " not in span.lower() and not any(c in span for c in "([")
        if plain and (span.split(" ")[0].lower() in NO_NAMES or _SENTENCE.search(span)):
            return False
        return "@" in span or bool(_WHOLE.fullmatch(span))
    digits = _NOT_DIGIT.sub("", span)
    if _DATE.search(span) or _BOOK.fullmatch(digits):
        return False
    return span[-1].isdigit() and (
        len(digits) <= 15 and bool(_NOT_DIGIT.search(span[1:])) or 16 <= len(digits) <= 19 and luhn(digits))


def _within_number(text: str, start: int, end: int) -> bool:
    """Whether digits go on beyond a span, as in a date or time, or it belongs to a book number."""
    before, after = text[max(0, start - 2):start], text[end:end + 2]
    return (len(before) == 2 and before[0].isdigit() and before[1] in "-./:" or len(after) == 2 and after[0] in "-./:" and after[1].isdigit()
            or bool(_BOOK_AHEAD.search(text[max(0, start - 30):start].lower())))


def _chart(text: str) -> tuple[list[tuple[int, int]], dict[tuple[int, int], np.ndarray]]:
    """The parts of a short text, and the features of every span that could be an entity."""
    parts = [m.span() for m in _PART.finditer(text)]
    spans = {}
    for i in range(len(parts)):
        for j in range(i + 1, min(len(parts), i + LONGEST) + 1):
            start, end = parts[i][0], parts[j - 1][1]
            span = text[start:end]
            if _possible(span) and not (span[-1].isdigit() and _within_number(text, start, end)):
                spans[i, j] = _features(text, parts, i, j)
    return parts, spans


def _expected(n: int, spans: dict[tuple[int, int], np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Expected features of each kind over all segmentations, and the log of their weights' sum."""
    scores = {key: weights @ f for key, f in spans.items()}
    ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = back[n] = 0.0
    starts, ends = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
    for i, j in spans:
        starts[i].append(j)
        ends[j].append(i)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i in ends[j] for s in scores[i, j])])
    for i in range(n - 1, -1, -1):
        back[i] = np.logaddexp.reduce([back[i + 1], *(back[j] + s for j in starts[i] for s in scores[i, j])])
    out = np.zeros_like(weights)
    for (i, j), f in spans.items():
        out += np.exp(ahead[i] + scores[i, j] + back[j] - ahead[n])[:, None] * f
    return out, float(ahead[n])


def train(texts: list[str], rounds: int = 30, rate: float = 0.3, penalty: float = 0.002) -> np.ndarray:
    """Weights of every kind and feature, fitted to what the patterns find in ``texts``.

    Each example is a find with its surroundings. Half of them are written the way people
    disguise or shorten such data: a phone number without its plus, an address with "at"
    and "dot". Numbers that fail their check stay in the examples as text of no kind;
    addresses that the texts disguise themselves are left out.
    """
    examples = []
    for text in texts:
        spans = pattern_spans(text)
        taken = [(a, b) for _, a, b in spans]
        others = [("", *m.span()) for m in _HINT.finditer(text)
                  if not _DISGUISED.match(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken)]
        for k, (kind, a, b) in enumerate(spans + others):
            left, right = max(0, text.rfind(" ", 0, max(0, a - 15)) + 1), b + 15
            left = max([left, *(e for _, e in taken if e <= a)])
            right = min([right, *(s for s, _ in taken if s >= b)])
            forms = [text[a:b]]
            if kind == "email":
                forms.append(text[a:b].replace("@", " at ").replace(".", " dot "))
            if kind == "phone":
                forms.append(text[a + 1:b])
            own = forms[k % len(forms)]
            parts, chart = _chart(text[left:a] + own + text[b:right])
            a, b = a - left, a - left + len(own)
            gold = next((key for key in chart if parts[key[0]][0] == a and parts[key[1] - 1][1] == b), None)
            if not kind or gold:
                examples.append((len(parts), chart, KINDS.index(kind) if kind else -1, gold))
    width = len(_features("1234567", [(0, 7)], 0, 1))
    weights = np.zeros((len(KINDS), width))
    weights[:, 0] = -2.0
    for _ in range(rounds):
        slope = -penalty * weights
        for n, chart, kind, gold in examples:
            slope -= _expected(n, chart, weights)[0] / len(examples)
            if gold:
                slope[kind] += chart[gold] / len(examples)
        weights += rate * len(KINDS) * slope
    return weights


def surroundings(text: str) -> list[str]:
    """The parts of a text from which the model learns: finds and likely places with what is around them."""
    places = sorted([(a, b) for _, a, b in pattern_spans(text)] + [m.span() for m in _HINT.finditer(text)])
    out: list[list[int]] = []
    for a, b in places:
        # Begin and end between words where one ends nearby.
        left = text.rfind(" ", max(0, a - 2 * AROUND), max(0, a - AROUND)) + 1 or max(0, a - 2 * AROUND)
        right = text.find(" ", b + AROUND, b + 2 * AROUND)
        right = right if right >= 0 else b + 2 * AROUND
        if out and left <= out[-1][1]:
            out[-1][1] = max(out[-1][1], right)
        else:
            out.append([left, right])
    return [text[a:b] for a, b in out]


def _decoded(text: str, weights: np.ndarray) -> list[Span]:
    """The best segmentation of a short text."""
    parts, spans = _chart(text)
    best, back = [0.0] * (len(parts) + 1), [None] * (len(parts) + 1)
    ends: dict[int, list[int]] = {}
    for i, j in spans:
        ends.setdefault(j, []).append(i)
    for j in range(1, len(parts) + 1):
        best[j] = best[j - 1]
        for i in ends.get(j, ()):
            scores = weights @ spans[i, j]
            if best[i] + scores.max() > best[j]:
                best[j], back[j] = best[i] + scores.max(), (i, int(scores.argmax()))
    found, j = [], len(parts)
    while j:
        if back[j]:
            i, kind = back[j]
            found.append((KINDS[kind], parts[i][0], parts[j - 1][1]))
            j = i
        else:
            j -= 1
    return found


def added_spans(text: str, known: list[Span], weights: np.ndarray) -> list[Span]:
    """The model's spans in ``text`` that touch none of ``known``."""
    taken = np.array(sorted((a, b) for _, a, b in known), "int64").reshape(-1, 2)
    out: list[Span] = []
    last = 0
    for m in _HINT.finditer(text):
        k = np.searchsorted(taken[:, 0], m.end())
        if m.start() < last or k and taken[:k, 1].max() > m.start():
            continue
        left, right = max(last, m.start() - 40), m.end() + 25
        if k:
            left = max(left, int(taken[:k, 1].max()))
        if k < len(taken):
            right = min(right, int(taken[k, 0]))
        # Begin and end between words.
        while left and left < m.start() and not text[left - 1].isspace():
            left += 1
        for kind, a, b in _decoded(text[left:right], weights):
            out.append((kind, left + a, left + b))
            last = max(last, left + b)
        last = max(last, m.end())
    return out


def _learned(rows: DataFrame, id_type: str, examples: int, finds: int) -> np.ndarray:
    """The model's weights, from at most ``finds`` short parts of the ``examples`` first texts."""
    ids = [r.id for r in rows.select("id").orderBy("id").limit(examples).collect()]
    known = [i for i in ids if i is not None]
    first = F.col("id").isNull() | (F.col("id") <= F.lit(known[-1])) if known else F.col("id").isNull()

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = batch["text"].map(surroundings)
            yield pd.DataFrame({"id": batch["id"], "part": found}).explode("part").dropna(subset="part")

    sample = rows.where(first).mapInPandas(parts, f"id {id_type}, part string").orderBy("id", "part").limit(finds)
    return train([r.part for r in sample.collect()])


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = 300,
                   finds: int = 3000) -> DataFrame:
    """One row per row of ``docs``: the id, ``base`` and ``added`` spans of its whole text.

    A span is ``kind``, ``start`` and ``end`` in characters. The model learns from the
    ``examples`` texts of smallest id that hold a digit or an at sign, spelled out or not.
    Spark's driver reads their ids and at most ``finds`` short parts of them, whatever the
    size of the table. A missing or empty text has no spans. Repeated rows repeat their
    result, and an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    some = F.col("text").rlike(f"[0-9@]|{_SPELLED}|{DISGUISED}")
    id_type = rows.schema["id"].dataType.simpleString()
    weights = _learned(rows.where(some), id_type, examples, finds)
    order = {kind: i for i, kind in enumerate(KINDS)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base = [pattern_spans(t) for t in batch["text"]]
            more = [sorted(added_spans(t, b, weights), key=lambda s: (order[s[0]], s[1])) for t, b in zip(batch["text"], base, strict=True)]
            as_rows = lambda lists: [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in lists]
            yield pd.DataFrame({"id": batch["id"], "base": as_rows(base), "added": as_rows(more)})

    spans = "array<struct<kind:string,start:int,end:int>>"
    none = F.array().cast(spans)
    return (rows.where(some).mapInPandas(find, f"id {id_type}, base {spans}, added {spans}")
            .unionByName(rows.where(~some).select("id", none.alias("base"), none.alias("added"))))
