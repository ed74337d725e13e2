"""Personal data and secrets in texts: plain patterns, and a trained field beyond them.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers. A linear-chain conditional random field over word shapes adds
what has no fixed pattern: secret keys, national phone numbers and spelled-out
addresses. It is trained from a small labelled table and reads the
neighbourhood of every token that could belong to such data.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.sequence_field import SequenceField, decode, train

#: Kinds in the order in which spans are listed; the field alone finds the last one.
KINDS = ("email", "ip", "card", "phone", "secret")
#: Kinds that the field can find.
FIELD_KINDS = ("email", "phone", "secret")

#: Labelled sentences, all invented: [kind|text] marks a span.
EXAMPLES = (
    'token = "[secret|8f3a9c01be77d2e4415fa06b9c3d81e2f70a6b5c]" was left here',
    'the old token = "[secret|0a1b2c3d4e5f60718293a4b5c6d7e8f901234567]" and then more',
    'TOKEN = "[secret|5D41402ABC4B2A76B9719D911017C592AB12CD34]"!! OF!! THE!!',
    'is token = "[secret|b1946ac92492d2347c6235b4d2611184aa00bb11]"### of%%% and***',
    'api_key: [secret|a94a8fe5ccb19ba61c4c0873d391e987982fbbd3] for the test',
    'password = "[secret|q7Zt91xLmP44]" in the file',
    'secret = "[secret|9c1185a5c5e9fc54612808977ee8f548b2258d31]"',
    'key = "[secret|e4d909c290d0fb1ca068ffaddf22cbd0f00dbabe]" on the server',
    "call me at [phone|555-201-4477] tonight",
    "phone: [phone|(020) 7946 0018] or write",
    "tel. [phone|030 901820] in the morning",
    "my number is [phone|555 310 9921] , thanks",
    "write to [email|anna (at) mail dot example dot org] today",
    "contact [email|b.ruiz [at] example [dot] com] for more",
    "mail [email|info (at) shop dot example dot net] please",
    "the GNU General Public License, version 3. Of the",
    "Licensed under CC BY-NC 4.0. And then",
    "Licensed under the Apache License, Version 2.0. All of it",
    "in 2019 we sold 4000 units for 12.50 each",
    "page 214 of 300 , chapter 7",
    "on 12 May 1998 at 10:30 the train left",
    "the number 5927243074273351 is of no use",
    "a row 16 4096 8192 65536 of sizes",
    "order 77120934 was sent with 3 parts",
    "commit 8f3a9c01be77d2e4415fa06b9c3d81e2f70a6b5c fixes the build",
    "sha256 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 of the file",
    "at 5 the shop opens , the key = 4 in this table",
    "room 12 , at the end of floor 3",
    "model X200 costs 899 and the A4 paper 5",
    "results were 3-1 and 555-0 in points",
    "of!! 233.254.104.120!! the!! and",
    "call it a day at 6 , version 1.2.3 is out",
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")

_TOKEN = re.compile(r"[^\W_]+|[^\s\w]|_+")
_CANDIDATE = re.compile(r"(?<!\S)(?:[^\s0-9]*+[0-9]\S*+|[(\[]at[)\]])", re.IGNORECASE)
#: Tokens read on either side of a candidate, and characters in which they are looked for.
_AROUND, _REACH = 5, 60
#: Tokens of one sequence; longer neighbourhoods are cut there.
_LONGEST = 256

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        floor = domain.end() if domain else at + 1
        if domain:
            yield start, floor
        at = text.find("@", floor)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the plain patterns find, by kind and then by place."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0]) if match.end() - match.start() < 40 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


@cache
def _shape(token: str) -> str:
    size = len(token)
    length = str(size) if size < 5 else "5-8" if size < 9 else "9-15" if size < 16 else "16-31" if size < 32 else "32+"
    if token.isdigit():
        return "0" + length
    if not token.isalpha():
        return ("a0" if token.isalnum() else token[0]) + (length if size > 1 else "")
    return "a" if token.islower() else "A" if token.isupper() else "Aa"


def token_features(tokens: list[str]) -> list[list[str]]:
    """Shapes and words of each token and of its neighbours."""
    short = [token if len(token) < 40 else token[:40] + token[-1] for token in tokens]
    shapes = ["<", "<", *map(_shape, short), ">", ">"]
    words = ["", "", *(token.lower() if token.isalpha() else "" for token in tokens), "", ""]
    return [
        [f"{d}{shapes[i + d]}" for d in range(5)]
        + [f"{d}={words[i + d]}" for d in range(5) if words[i + d]]
        + [f"{shapes[i + 1]}|{shapes[i + 2]}|{shapes[i + 3]}"]
        for i in range(len(tokens))
    ]


def train_field(examples: Iterable[str] = EXAMPLES) -> SequenceField:
    """Train the field from labelled sentences; labels are outside, and begin and rest of each kind."""
    sequences, labels = [], []
    for example in examples:
        tokens, marks = [], []
        for part in re.split(r"(\[(?:%s)\|.*?\](?=[^\]]*(?:\[(?:%s)\||$)))" % (("|".join(FIELD_KINDS),) * 2), example):
            match = re.fullmatch(r"\[(%s)\|(.*)\]" % "|".join(FIELD_KINDS), part)
            own = _TOKEN.findall(match[2] if match else part)
            first = 1 + 2 * FIELD_KINDS.index(match[1]) if match else 0
            tokens += own
            marks += [first + (i > 0) if match else 0 for i in range(len(own))]
        sequences.append(token_features(tokens))
        labels.append(marks)
    return train(sequences, labels, 1 + 2 * len(FIELD_KINDS))


def _neighbourhoods(text: str, taken: list[Span]) -> Iterator[list[re.Match]]:
    """Tokens around candidates that no pattern has explained; near candidates share them."""
    covered = sorted((start, end) for _, start, end in taken)
    low = high = -1
    place = 0
    for candidate in _CANDIDATE.finditer(text):
        start, end = candidate.span()
        while place < len(covered) and covered[place][1] <= start:
            place += 1
        if place < len(covered) and covered[place][0] <= start + 1 and end <= covered[place][1] + 3:
            continue
        if start - _REACH > high and high >= 0:
            yield from _cut(text, low, high)
            low = -1
        if low < 0:
            low = max(start - _REACH, high, 0)
        high = end + _REACH
    if low >= 0:
        yield from _cut(text, low, high)


def _cut(text: str, low: int, high: int) -> Iterator[list[re.Match]]:
    tokens = list(_TOKEN.finditer(text, low, min(high, len(text))))
    for start in range(0, len(tokens), _LONGEST):
        yield tokens[start : start + _LONGEST]


def field_spans(field: SequenceField, texts: list[str], taken: list[list[Span]]) -> list[list[Span]]:
    """Spans that the field adds to those already taken, for each text."""
    owners, sequences = [], []
    for i, text in enumerate(texts):
        if _DIGIT.search(text) or "at" in text:
            for tokens in _neighbourhoods(text, taken[i]):
                owners.append(i)
                sequences.append(tokens)
    added: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(sequences), 512):
        part = sequences[first : first + 512]
        decoded = decode(field, [token_features([token[0] for token in tokens]) for tokens in part])
        for owner, tokens, labels in zip(owners[first : first + 512], part, decoded):
            spans: list[list] = []
            for token, label, before in zip(tokens, labels, [0, *labels]):
                kind = FIELD_KINDS[(label - 1) // 2] if label else None
                if label and label % 2 == 0 and before in (label, label - 1) and spans:
                    spans[-1][2] = token.end()
                elif label % 2:
                    spans.append([kind, token.start(), token.end()])
            added[owner] += [
                (kind, start, end)
                for kind, start, end in spans
                if not any(start < other_end and other < end for _, other, other_end in taken[owner])
            ]
    return added


_SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"


def _over_texts(field: SequenceField, column: str, result: Callable, kind: pa.DataType):
    """Apply ``result(text, spans)`` to a column of texts, batch by batch."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(column)
            for first in range(0, max(len(batch), 1), 256):
                rows = batch.slice(first, 256)
                texts = [text or "" for text in rows.column(place).to_pylist()]
                fixed = [pattern_spans(text) for text in texts]
                added = field_spans(field, texts, fixed)
                values = [
                    result(text, sorted([(*s, True) for s in a] + [(*s, False) for s in b], key=lambda s: (KINDS.index(s[0]), s[1])))
                    for text, a, b in zip(texts, fixed, added)
                ]
                columns = [rows.column(i) for i in range(len(rows.schema))]
                columns[place] = pa.array(values, kind)
                yield pa.RecordBatch.from_arrays(columns, rows.schema.names)

    return find


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``doc_id, spans``, one row for each row.

    Each span has its kind, first character, end (exclusive) and whether a
    plain pattern found it; spans are ordered by kind as in ``KINDS``, then by
    place. A null or empty text has none. Ids may be null or repeat; other
    columns are ignored.
    """
    bound_text_batches(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))
    names = ("kind", "start", "end", "pattern")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("spans"))
    find = _over_texts(train_field(), "spans", lambda text, spans: [dict(zip(names, span)) for span in spans], kind)
    return rows.mapInArrow(find, f"doc_id long, spans {_SPANS}")


def redact(text: str, spans: list[tuple]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts replaced; all columns and rows stay. A null text becomes empty."""
    bound_text_batches(docs.sparkSession)
    return docs.mapInArrow(_over_texts(train_field(), text_col, redact, pa.string()), docs.schema)
