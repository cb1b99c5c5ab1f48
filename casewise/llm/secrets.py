"""Secrets in text: patterns, and encoded candidates confirmed by their structure.

A long base64 or hexadecimal run is reported as a key only when its decoded
bytes parse as one: nested lengths that fit, and the fields that private keys
begin with.  A run may be wrapped over lines, and its line breaks may be escaped,
as in JSON.  A signed token is reported only when its header and claims decode
to JSON and the header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order that ranks spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "key", "signed")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ARMOURED = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z0-9 ]*PRIVATE KEY-----")
_ESCAPED = re.compile(r"\\+[nrt]?")
#: Where a key can begin, by the bits that a character holds: base64 or hexadecimal.
_STARTS = {6: re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))[Mb][A-Za-z0-9+/_-]{15,}={0,2}"),
           4: re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff])[0-9A-Fa-f]{14,}")}
#: One line of a key, and what parts it from the next.
_LINES = {bits: re.compile(line + r"(?:\s|\\+(?:[nrt]|(?=/)))*")
          for bits, line in ((6, "([A-Za-z0-9+/_-]+)(={0,2})"), (4, "([0-9A-Fa-f]+)()"))}
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _OBJECT, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def from_base64(text: str) -> bytes:
    """Decoded standard or URL-safe base64, with or without padding; empty if malformed."""
    plain = "".join(text.split()).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def nested_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) values that fill ``data`` exactly; None if lengths do not fit."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length >= 128:
            width = length - 128
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length = int.from_bytes(data[at:at + width])
            at += width
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: a version number, then the numbers of an
    RSA or DSA key, an elliptic-curve secret, or an algorithm and a wrapped
    key; or the length-prefixed fields of an OpenSSH key."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at:at + 4])
        return at + 4 <= len(data)
    outer = nested_values(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    fields = nested_values(outer[0][1]) or []
    tags = [tag for tag, _ in fields]
    if len(tags) < 2 or tags[0] != _INTEGER or len(fields[0][1]) != 1:
        return False
    if tags[1] == _SEQUENCE:
        algorithm = nested_values(fields[1][1]) or [(0, b"")]
        return algorithm[0][0] == _OBJECT and tags[2:3] == [_OCTETS]
    return tags[1] == _OCTETS or len(tags) >= 6 and set(tags) == {_INTEGER}


def least_size(data: bytes) -> int:
    """How many bytes a private key with this beginning takes, as far as the lengths
    in it tell: more than there are until all lengths are known.  0 if it is none."""
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for skipped in (0, 0, 0, 4, 0):  # the number of keys stands before the public one
            at += skipped
            if at + 4 > len(data):
                return at + 4
            at += 4 + int.from_bytes(data[at:at + 4])
        return at
    if len(data) < 12 or data[0] != _SEQUENCE:
        return 0
    width = max(data[1] - 128, 0)
    head = 2 + width
    if width > 4 or data[head:head + 2] != bytes([_INTEGER, 1]):
        return 0
    return head + (int.from_bytes(data[2:head]) if width else data[1])


def key_end(text: str, start: int, bits: int) -> int | None:
    """The end of the private key that begins at ``start``, over as many lines as its
    lengths ask for; None if there is none.  A character holds 6 or 4 ``bits``."""
    parts, count, wanted, at = [], 0, 8 * len(_OPENSSH) // bits, start
    while wanted <= len(text) - start and (line := _LINES[bits].match(text, at)):
        parts.append(line[1])
        count, at = count + len(line[1]), line.end()
        if count < wanted:
            continue
        held = "".join(parts)
        data = bytes.fromhex(held[:count // 2 * 2]) if bits == 4 else from_base64(held[:count - (count % 4 == 1)])
        wanted = -(-8 * least_size(data) // bits)
        if count >= wanted:
            return line.end(2) if count == wanted and is_private_key(data) else None
    return None


def is_signed_header(header: str, claims: str) -> bool:
    """Whether two base64 parts are a token's JSON header, naming its algorithm, and JSON claims."""
    try:
        head, body = (json.loads(from_base64(part)) for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ends are exclusive."""
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    hexadecimal = [m.span() for m in _HEX.finditer(text)]
    found += [("hex", *span) for span in hexadecimal]
    found += [("key", a, b) for a, b in hexadecimal
              if text.startswith("30", a) and (b - a) % 2 == 0 and is_private_key(bytes.fromhex(text[a:b]))]
    if "-----BEGIN" in text:
        found += [("key", *m.span()) for m in _ARMOURED.finditer(text)
                  if is_private_key(from_base64(_ESCAPED.sub("", m[1])))]
    keys = [(a, b) for kind, a, b in found if kind == "key"]
    for bits, starts in _STARTS.items():
        for m in starts.finditer(text):
            if any(a <= m.start() < b for a, b in keys):
                continue
            end = key_end(text, m.start(), bits)
            if end is None and bits == 6 and is_private_key(from_base64(m[0])):
                end = m.end()
            if end is not None:
                keys.append((m.start(), end))
                found.append(("key", m.start(), end))
    if "eyJ" in text:
        found += [("signed", *m.span()) for m in _SIGNED.finditer(text) if is_signed_header(m[1], m[2])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets_in(text: Column | str) -> Column:
    """``secret_spans`` of a text column as an array of (kind, start, end), in code
    points.  A null or empty text has none."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts],
                         dtype=object)

    return spans(text)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
