"""Secrets in texts: assignments, access keys, hex strings, and encoded keys.

Pattern matches are reported as they are.  Longer base64 and hex runs are
candidates for encoded keys: they are decoded, and reported only when the
bytes have the structure of a key.  That is a DER key whose nested lengths
fit exactly, an OpenSSH key, or a signed web token whose header names an
algorithm.

A null text counts as empty; each row gives one result row.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from workweb.llm.batches import map_texts

Span = tuple[int, int, str]

# Pattern kinds in the order in which they are listed at one start, with the test of a match.
_ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Shorter runs would be dropped anyway; a run is always taken whole.
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")

_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
# Base64 in one or more lines, as key files wrap it; breaks may be indented, or written out as in JSON.
_BREAK = r"(?:(?:\\r)?\\n|\r?\n[\x20\t]*)"
_BASE64 = re.compile(rf"(?:(?<![A-Za-z0-9+/\\])|(?<=\\n))[A-Za-z0-9+/]{{40,}}(?:{_BREAK}[A-Za-z0-9+/]+)*={{0,2}}")
_BASE64_LINE = re.compile(rf"({_BREAK})?([A-Za-z0-9+/]+)")
# How the first bytes of keys look in base64: a DER sequence, an OpenSSH public and private key.
_KEY_STARTS = ("M", "AAAA", "b3BlbnNzaC1rZXktdjE")
_LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")

#: How the types of OpenSSH keys begin, and more fields than any of them has.
_SSH_TYPES, _MOST_FIELDS = (b"ssh-", b"ecdsa-", b"sk-"), 20

_SEQUENCE, _INTEGER, _BITS, _OCTETS, _OBJECT_ID = 0x30, 0x02, 0x03, 0x04, 0x06


def _der_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER item at ``at``; None unless it fits in ``data``."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start : start + size], "big"), start + size
    return (tag, start, start + length) if start + length <= len(data) else None


def _der_tags(data: bytes, start: int, end: int) -> list[int] | None:
    """Tags of the items that fill ``data[start:end]`` exactly, else None."""
    tags = []
    while start < end:
        item = _der_item(data, start)
        if item is None or item[2] > end:
            return None
        tags.append(item[0])
        start = item[2]
    return tags


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence laid out as a private or public key."""
    outer = _der_item(data, 0)
    if outer is None or outer[0] != _SEQUENCE or outer[2] != len(data):
        return False
    tags = _der_tags(data, outer[1], outer[2])
    if not tags:
        return False
    inner = _der_item(data, outer[1])
    names_algorithm = inner and inner[0] == _SEQUENCE and (_der_tags(data, inner[1], inner[2]) or [0])[0] == _OBJECT_ID
    return (
        (len(tags) >= 6 and set(tags) == {_INTEGER})  # RSA or DSA: the numbers themselves
        or tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]  # a private key with its algorithm
        or tags[:2] == [_INTEGER, _OCTETS]  # an elliptic-curve private key
        or (tags == [_SEQUENCE, _BITS] and bool(names_algorithm))  # a public key
    )


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key, or a public one whose nested lengths fit."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    at, fields = 0, 0
    while at + 4 <= len(data):
        length = int.from_bytes(data[at : at + 4], "big")
        if fields == 0 and not data[at + 4 : at + 4 + length].startswith(_SSH_TYPES):
            return False
        at, fields = at + 4 + length, fields + 1
    return at == len(data) and fields >= 2


def is_token_header(part: str) -> bool:
    """Whether ``part`` decodes to a JSON object that names a signing algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _key_kind(data: bytes) -> str | None:
    return "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None


def _from_base64(run: str) -> bytes:
    try:
        return base64.b64decode(run + "=" * (-len(run) % 4))
    except binascii.Error:
        return b""


def _der_chars(start: str) -> int:
    """Unpadded base64 characters of the DER item that begins with ``start``, by its own length."""
    head = _from_base64(start[:8])
    size = head[1] & 0x7F if head[1] >= 0x80 else 0
    length = int.from_bytes(head[2 : 2 + size], "big") if size else head[1]
    return -(-(2 + size + length) * 4 // 3)


def _ssh_ends(compact: str, begin: int) -> list[int]:
    """Where an OpenSSH public key that begins at ``begin`` may end, by its nested lengths; the last comes first."""
    ends, at = [], 0
    for field in range(_MOST_FIELDS):
        first = begin + at // 3 * 4
        head = _from_base64(compact[first : first + 20])[at % 3 :]
        # A key begins with its type, and the next key's type ends it.
        if len(head) < 4 or head[4:].startswith(_SSH_TYPES) != (field == 0):
            break
        at += 4 + int.from_bytes(head[:4], "big")
        end = begin + -(-at * 4 // 3)
        if end > len(compact):
            break
        ends.append(end)
    return ends[:0:-1]


def _base64_keys(text: str, run: re.Match[str]) -> list[Span]:
    """Keys in a run of base64 lines; each begins with a line and ends with one, and other words may follow."""
    lines = [m.span(2) for m in _BASE64_LINE.finditer(text, *run.span())]
    compact = "".join(text[start:end] for start, end in lines)
    ends = list(accumulate(end - start for start, end in lines))
    line_of = {end: i for i, end in enumerate(ends)}
    found, i = [], 0
    while i < len(lines):
        begin, last = ends[i] - (lines[i][1] - lines[i][0]), None
        if compact.startswith(_KEY_STARTS, begin) and len(compact) - begin >= 8:
            if compact[begin] == "M":
                possible = [begin + _der_chars(compact[begin : begin + 8])]
            else:
                possible = _ssh_ends(compact, begin) if compact[begin] == "A" else [ends[-1]]
            for end in possible:
                if end in line_of and (kind := _key_kind(_from_base64(compact[begin:end]))):
                    last = line_of[end]
                    found.append((lines[i][0], run.end() if last == len(lines) - 1 else lines[last][1], kind))
                    break
        i = i + 1 if last is None else last + 1
    return found


def _in_order(spans: list[Span]) -> list[Span]:
    """By start, then kind."""
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three patterns."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return _in_order(found)


def key_spans(text: str) -> list[Span]:
    """Encoded keys and signed tokens whose decoded structure is confirmed."""
    found = [(*m.span(), "signed_token") for m in _TOKEN.finditer(text) if is_token_header(m[1])]
    found += [key for m in _BASE64.finditer(text) for key in _base64_keys(text, m)]
    found += [(*m.span(), kind) for m in _LONG_HEX.finditer(text) if (kind := _key_kind(bytes.fromhex(m[0])))]
    return _in_order(found)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts, a digest of the pattern matches' places, and all places.

    Columns: doc_id, n_assign, n_access, n_hex, n_keys, base_sha256 (of the
    pattern matches alone) and spans, as kind:start:end in code points.
    """

    def scan(texts: Sequence[str]) -> dict:
        found = [(pattern_spans(t), key_spans(t)) for t in texts]
        return {
            **{f"n_{kind}": [sum(s[2] == kind for s in base) for base, _ in found] for kind in KINDS[:3]},
            "n_keys": [len(keys) for _, keys in found],
            "base_sha256": [hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found],
            "spans": [_written(_in_order(base + keys)) for base, keys in found],
        }

    counts = {name: "long" for name in ("n_assign", "n_access", "n_hex", "n_keys")}
    return map_texts(docs, scan, {**counts, "base_sha256": "string", "spans": "string"})
