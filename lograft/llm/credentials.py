"""Secrets in texts: strong patterns on their own, weak ones by their company.

Strong findings are assignments to a secret's name (``assign``), access key
identifiers (``access``) and long hexadecimal strings (``hex``).  A login
name, a random-looking string or the address of a service means nothing by
itself.  Each plays one part of a credential, and they are reported only where
complementary parts lie in one scope: a secret with a login, an access key or
an address, all within ``SCOPE`` characters.  An address that holds a secret, as its
password or in its query, is taken apart, so that its parts belong together.  The parts of a document are joined as intervals,
in one sweep over them in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.storage import ship_package

STRONG = ("assign", "access", "hex")
SCOPE = 200
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: One of these is in every text with an assignment; looking for them first is much faster.
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_LOGIN = re.compile(r"""(?<!://)\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.A | re.I)
#: 20 characters or more with a digit, an upper-case and a lower-case letter among them.
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                     r"[A-Za-z0-9+/_-]{20,}={0,2}")
_ADDRESS = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", re.A | re.I)
#: Login and password before the host of an address, and a value in its query or fragment.
_USER_INFO = re.compile(r"://([^\s/?#:@]*)(?::([^\s/?#]*))?@")
_VALUE = re.compile(r"[?&;#][^=?&;#\s]*=([^&;#\s]+)")

Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the strong findings, by start and then kind."""
    lower = text.lower()
    found = []
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], STRONG.index(s[0])))


def _is_random(value: str) -> bool:
    return any(_RANDOM.fullmatch(part) for part in unquote(value).split("."))


def _address_parts(text: str, start: int, end: int) -> list[tuple[int, int, str, str]]:
    """The secrets in an address with their logins and the host and path; the whole address if it has no secret."""
    parts = []
    for info in _USER_INFO.finditer(text, start, end):
        if info[2]:
            parts.append((*info.span(2), "secret", "key"))
            if info[1]:
                parts.append((*info.span(1), "name", "login"))
        elif _is_random(info[1]):
            parts.append((*info.span(1), "secret", "key"))
    parts += [(*value.span(1), "secret", "key") for value in _VALUE.finditer(text, start, end) if _is_random(value[1])]
    if not parts:
        return [(start, end, "name", "address")]
    info = _USER_INFO.match(text, text.index("://", start), end)
    host = info.end() if info else start
    query = text.find("?", host, end)
    stop = min([part[0] for part in parts if part[0] >= host] + [end if query < 0 else query])
    return parts + [(host, stop, "name", "address")] * (stop > host)


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts of credentials next to a complementary part, strong or weak, by start."""
    parts = [(start, end, "secret" if kind != "access" else "name", None) for kind, start, end in strong]
    taken = [(start, end) for _, start, end in strong]
    weak = []
    if ":" in text or "=" in text:
        weak += [(*m.span(), "name", "login") for m in _LOGIN.finditer(text)]
    if "://" in text:
        weak += [part for m in _ADDRESS.finditer(text) for part in _address_parts(text, *m.span())]
    if not weak and not any(role == "name" for _, _, role, _ in parts):
        return []  # nothing that a secret could belong to
    known = {end for _, end, _, kind in weak if kind != "address"}  # a slash before one of these is not part of it
    weak += [(*m.span(), "secret", "key") for m in _RANDOM.finditer(text) if m.end() not in known]
    i = 0
    for part in sorted(weak, key=lambda p: (p[0], -p[1])):  # leave out what a strong finding or an earlier part covers
        while i < len(taken) and taken[i][1] <= part[0]:
            i += 1
        if i == len(taken) or taken[i][0] >= part[1]:
            if not (parts and parts[-1][3] and parts[-1][1] > part[0]):
                parts.append(part)
    parts.sort(key=lambda p: p[:2])
    near = set()
    for order in (range(len(parts)), range(len(parts) - 1, -1, -1)):
        last: dict[str, int] = {}  # the closest part of each role, seen from this side
        for n in order:
            other = last.get("name" if parts[n][2] == "secret" else "secret")
            if other is not None:
                a, b = sorted((n, other))
                if parts[b][0] - parts[a][1] <= SCOPE:
                    near.add(n)
            last[parts[n][2]] = n
    return [(parts[n][3], *parts[n][:2]) for n in sorted(near) if parts[n][3]]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, strong, linked)`` per row of ``docs(doc_id, text, ...)``.

    Both are arrays of ``(kind, start, end)`` in code points, the end exclusive.
    A null text has none; a text of any length is searched whole, in time that grows with its length.  Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[list[Span]]) -> pa.Array:
            return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in found], spans)

        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            strong = [strong_spans(t) for t in texts]
            linked = [linked_spans(t, s) for t, s in zip(texts, strong)]
            yield pa.RecordBatch.from_arrays([batch.column(0), rows(strong), rows(linked)], ["doc_id", "strong", "linked"])

    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, strong {kind}, linked {kind}")


def redacted(text: str | None) -> str | None:
    """The text with every finding replaced by its kind in angle brackets."""
    if not text:
        return text
    strong = strong_spans(text)
    out, at = [], 0
    for kind, start, end in sorted(strong + linked_spans(text, strong), key=lambda s: s[1:]):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with every finding redacted; null texts, repeated rows and the other columns stay as they are."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            text = pa.array([redacted(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), text)

    return docs.mapInArrow(run, docs.schema)
