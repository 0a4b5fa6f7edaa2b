"""Find credentials in texts, linking the parts of multipart ones.

Some parts speak for themselves: a value assigned to a secret's name, a cloud
access key, a long hexadecimal string.  Others are everyday text unless they
come together: a login name, a random-looking token, a service address.  Such
weak candidates are joined with the parts in their scope, and reported only
when the complementary parts are among them.  In any text the scope is
``REACH`` characters; parts that stand directly in the same braces, or in the
same paragraph of settings, may be ``SETTINGS`` characters apart.  A password
inside an address needs no other part.

Scopes never cross documents, so the interval join runs inside each row over
sorted lists of intervals and needs no shuffle.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters between two parts of one credential outside a common block or paragraph, at most.
REACH = 200
#: The same inside one.
SETTINGS = 4000

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED = ("password", "passwd", "secret", "token", "api_key", "apikey")
MIN_ASSIGNED = 12

LOGIN = re.compile(r"""(?:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.ASCII | re.IGNORECASE)
LOGINS = ("user", "login", "client", "account")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+]{1,15}://[^\x00-\x20"'<>]+""")
#: User and password of an address.
USERINFO = re.compile(r"://([^/?#:@]*):([^/?#]+)@")
#: Two or more lines without a blank one between them.
PARAGRAPH = re.compile(r"^(?:[^\S\n]*+\S[^\n]*+(?:\n|\Z)){2,}+", re.MULTILINE)
#: A line that names a setting; three of four lines do in a paragraph of settings.
SETTING = re.compile(r"""^\s*["']?[\w.-]+["']?\s*[:=]""", re.MULTILINE)
BRACE = re.compile(r"[{}]")

#: Kinds in the order in which spans with one start are listed, with their role.
KINDS = {"assign": "secret", "access": "identifier", "hex": "secret", "login": "identifier", "random": "secret", "endpoint": "endpoint",
         "password": "secret"}
BASE = ("assign", "access", "hex")
ORDER = {kind: k for k, kind in enumerate(KINDS)}
#: Roles that a weak candidate needs near it.
NEEDS = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}


class Span(NamedTuple):
    """A part of a credential; code points, ``end`` exclusive."""

    start: int
    order: int
    end: int
    kind: str

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def _span(kind: str, match: re.Match) -> Span:
    return Span(match.start(), ORDER[kind], match.end(), kind)


def base_spans(text: str, lower: str) -> list[Span]:
    """Parts that count on their own."""
    found = [_span("hex", m) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [_span("access", m) for m in ACCESS.finditer(text)]
    if any(name in lower for name in ASSIGNED):
        # A short value uses up its text, so the length is looked at after matching.
        found += [_span("assign", m) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    return found


def weak_spans(text: str, lower: str, taken: list[Span]) -> list[Span]:
    """Parts that count only together, unless a base span covers them."""
    found = [_span("login", m) for m in LOGIN.finditer(text)] if any(name in lower for name in LOGINS) else []
    if "://" in text:
        for m in ENDPOINT.finditer(text):
            found.append(_span("endpoint", m))
            if user := USERINFO.search(text, m.start(), m.end()):
                found += [Span(user.start(k), ORDER[kind], user.end(k), kind) for k, kind in ((1, "login"), (2, "password")) if user[k]]
    if found or any(s.kind == "access" for s in taken):
        found += [_span("random", m) for m in RANDOM.finditer(text)]
    near = _Intervals(taken)
    return [s for s in found if not near.cover(s.start, s.end)]


class _Intervals:
    """Spans sorted by start, to ask whether any lies close to another."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans)
        self.starts = [s.start for s in spans]
        self.ends = list(accumulate((s.end for s in spans), max))

    def within(self, start: int, end: int, reach: int) -> bool:
        """Whether a span overlaps [start - reach, end + reach)."""
        before = bisect_left(self.starts, end + reach)
        return before > 0 and self.ends[before - 1] > start - reach

    def cover(self, start: int, end: int) -> bool:
        """Whether one span holds all of [start, end)."""
        before = bisect_right(self.starts, start)
        return before > 0 and self.ends[before - 1] >= end


def scopes(text: str, spans: list[Span]) -> list[list[tuple[str, int]]]:
    """For each of the sorted spans, the innermost braces and the paragraph of settings that it stands in."""
    out: list[list[tuple[str, int]]] = [[] for _ in spans]
    opened, at = [], 0
    braces = [(m.start(), m[0]) for m in BRACE.finditer(text)] if "{" in text else []
    for place, brace in [*braces, (len(text), "")]:
        while at < len(spans) and spans[at].start < place:
            if opened:
                out[at].append(("braces", opened[-1]))
            at += 1
        if brace == "{":
            opened.append(place)
        elif opened:
            opened.pop()
    starts = [s.start for s in spans]
    for m in PARAGRAPH.finditer(text):
        own = range(bisect_left(starts, m.start()), bisect_left(starts, m.end()))
        if len(own) > 1 and 4 * len(SETTING.findall(m[0])) >= 3 * len(m[0].splitlines()):
            for k in own:
                out[k].append(("paragraph", m.start()))
    return out


def find(text: str) -> list[Span]:
    """All credential parts of a text, by start and kind."""
    lower = text.lower()
    base = base_spans(text, lower)
    weak = weak_spans(text, lower, base)
    if not weak:
        return sorted(base)
    parts = sorted(base + weak)
    around = scopes(text, parts)
    groups: dict[tuple, list[Span]] = {}
    for s, places in zip(parts, around):
        for place in [None, *places]:
            groups.setdefault((place, KINDS[s.kind]), []).append(s)
    near = {key: _Intervals(group) for key, group in groups.items()}

    def linked(s: Span, places: list[tuple[str, int]], role: str) -> bool:
        return any((place, role) in near and near[place, role].within(s.start, s.end, SETTINGS if place else REACH) for place in [None, *places])

    return [s for s, places in zip(parts, around) if s.kind in (*BASE, "password") or all(linked(s, places, r) for r in NEEDS[KINDS[s.kind]])]


def redact(text: str, spans: list[Span]) -> str:
    """Replace the spans by their kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join(out) + text[at:] if out else text


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its credential parts.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds, ``n_linked``
    the weak candidates that were confirmed; ``spans`` lists all parts as
    kind:start:end by start, then kind, and ``base_sha256`` is the digest of
    such a list of the base kinds.  A null text counts as empty and has none;
    repeated rows are kept.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    names = ["id", *[f"n_{k}" for k in BASE], "n_linked", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(t or "") for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s.kind == k for s in spans) for spans in found], pa.int64()) for k in BASE]
            linked = pa.array([sum(s.kind not in BASE for s in spans) for spans in found], pa.int64())
            base = [",".join(str(s) for s in spans if s.kind in BASE) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *counts, linked, pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                 pa.array([",".join(map(str, spans)) for spans in found], pa.string())], names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_assign long, n_access long, n_hex long, n_linked long, base_sha256 string, spans string"
                           ).withColumnRenamed("id", id_col)


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every credential part in ``text_col`` replaced by its kind.

    Other columns and all rows stay as they are, and so do null and empty texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else redact(t, find(t)) for t in batch.column(text_col).to_pylist()]
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
