"""Find credentials in texts, also those whose parts only give themselves away together.

Assigned passwords and tokens, access key ids and long hexadecimal strings are
reported wherever they stand. A login name, a short password, a random-looking
word or an address means little alone. Such weak parts are looked up around each
secret, within its paragraph and a fixed reach, and reported only if an
identifier and a secret meet there and one of them is strong or an endpoint is
near as well.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of parts in the order in which they are listed where several begin at one character.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
#: Least lengths of an assigned value, an access key id and a hexadecimal string; shorter assigned values are weak.
VALUE, ACCESS, HEX, WEAK_VALUE = 12, 18, 16, 6

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{%d,}" % HEX)
IDENTIFIER = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.A | re.I)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|\b(?:host(?:name)?|server|endpoint)["']?\x20*[:=]\x20*["']?[a-z0-9][a-z0-9.:/-]{3,}""", re.A | re.I)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
MIXED = (re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[0-9]"))
BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

PART = "struct<kind:string,start:long,end:long>"


class Part(NamedTuple):
    start: int
    end: int
    kind: str
    strong: bool = False


def certain_parts(text: str) -> tuple[list[Part], list[Part]]:
    """Parts that count wherever they stand, and assigned values that are too short for that."""
    found, short = [], []
    if ":" in text or "=" in text:
        for m in ASSIGNED.finditer(text):
            size = m.end(2) - m.start(2)
            if size >= VALUE:
                found.append(Part(*m.span(), "assign", True))
            elif size >= WEAK_VALUE:
                short.append(Part(*m.span(), "secret"))
    if "AKIA" in text:
        found += [Part(*m.span(), "access", True) for m in ACCESS_ID.finditer(text) if m.end() - m.start() >= ACCESS]
    found += [Part(*m.span(), "hex") for m in HEXADECIMAL.finditer(text)]
    return found, short


def _apart(parts: list[Part], taken: list[Part]) -> list[Part]:
    """Sorted ``parts`` without those that overlap one of ``taken`` or an earlier part."""
    taken, kept, i, last, reach = sorted(taken), [], 0, 0, 0
    for p in sorted(parts):
        while i < len(taken) and taken[i].start < p.end:
            reach = max(reach, taken[i].end)
            i += 1
        if p.start >= max(reach, last):
            kept.append(p)
            last = p.end
    return kept


def _nearest(parts: list[Part], to: Part, low: int, high: int) -> Part | None:
    """Of sorted parts that don't overlap, the one nearest to ``to`` that lies between two places."""
    i = bisect_left(parts, (to.start,))
    around = [p for p in parts[max(0, i - 1): i + 2] if p.start >= low and p.end <= high and p[:2] != to[:2]]
    return min(around, key=lambda p: (max(p.start - to.end, to.start - p.end), p.start), default=None)


def credentials(text: str, certain: list[Part], short: list[Part], reach: int) -> list[tuple[Part, Part, Part | None]]:
    """Secrets with the identifier, and the endpoint if any, that stand nearest within their scope."""
    strong = _apart([p for p in certain if p.kind == "access"], [])
    weak = [Part(*m.span(), "identifier") for m in IDENTIFIER.finditer(text)] if ":" in text or "=" in text else []
    names = sorted(strong + _apart(weak, certain))
    if not names:
        return []
    random = [Part(*m.span(), "secret") for m in RANDOM.finditer(text) if all(c.search(m[0]) for c in MIXED)]
    ends = _apart([Part(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)], certain)
    assigned = [p for p in certain if p.kind == "assign"]
    plain = _apart([p for p in certain if p.kind == "hex"], assigned)
    secrets = sorted(assigned + plain + _apart(short + random, certain + names + ends))
    breaks = [0, *(m.end() for m in BLANK_LINE.finditer(text)), len(text)]
    found = []
    for s in secrets:
        k = bisect_left(breaks, s.start + 1)
        low, high = max(breaks[k - 1], s.start - reach), min(breaks[k], s.end + reach)
        end = _nearest(ends, s, low, high)
        name = _nearest(names if s.strong or end else strong, s, low, high)
        if name:
            found.append((name, s, end))
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 300) -> DataFrame:
    """Secrets in every whole text of ``docs``, a row for each row.

    Returns ``id_col``, ``parts`` (kind, start and end in characters, by start and
    then by kind) and ``credentials``: each secret with the identifier and the
    endpoint found within ``reach`` characters of it in its paragraph. Weak parts
    are in ``parts`` only if they belong to a credential. Null and empty texts
    have no parts, repeated rows each give a row, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    part = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    names = ("identifier", "secret", "endpoint")

    def scan(text: str) -> tuple[list, list]:
        certain, short = certain_parts(text)
        linked = credentials(text, certain, short, reach)
        parts = {*certain, *(p for c in linked for p in c if p)}
        order = sorted(parts, key=lambda p: (p.start, KINDS.index(p.kind), p.end))
        return ([{"kind": p.kind, "start": p.start, "end": p.end} for p in order],
                [{n: p and {"kind": p.kind, "start": p.start, "end": p.end} for n, p in zip(names, c, strict=True)} for c in linked])

    def run(batches):
        for batch in batches:
            found = [scan(text) if text else ([], []) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([p for p, _ in found], pa.list_(part)),
                                   pa.array([c for _, c in found], pa.list_(pa.struct([(n, part) for n in names])))],
                                  [id_col, "parts", "credentials"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` {kind}, parts array<{PART}>, credentials array<struct<{','.join(f'{n}:{PART}' for n in names)}>>")
