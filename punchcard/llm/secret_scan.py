"""Secret scan: patterns for plain secrets and structural confirmation of encoded keys and tokens.

Long base64 and hex runs are common and mostly harmless. They are reported as
keys or tokens only if their decoded bytes have the structure of one: DER
nesting whose lengths add up, length-prefixed SSH fields, or a signed token's
header. Keys are usually wrapped into lines, so they are decoded across line
breaks, up to the line end where their own lengths say that they end.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.tables import read_table

ASSIGNED = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{24,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,})\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")

LEAST_KEY_BYTES = 24
LEAST_ASSIGNED = 6
LEAST_ACCESS = 20
OPENSSH = b"openssh-key-v1\0"
SSH_NAMES = (b"ssh-", b"ecdsa-sha2-", b"sk-")
PADDING = re.compile("={0,2}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "der_key", "ssh_key", "signed_token")

FOUND_SCHEMA = "doc_id long, found array<struct<kind:string,start:int,end:int>>"


def decoded(text: str) -> bytes:
    """Bytes of a base64 text in either alphabet, with or without padding; empty if it is none."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER items that fill ``data`` exactly; None if the lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size > 127:
            wide = size - 128
            size = int.from_bytes(data[at : at + wide])
            at += wide
            if not 1 <= wide <= 4:
                return None
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Whether bytes are one DER sequence of key parts: integers, algorithm names and bit or octet strings."""
    outer = der_items(data) if data[:1] == b"\x30" and len(data) >= LEAST_KEY_BYTES else None
    if not outer or len(outer) != 1 or not (parts := der_items(outer[0][1])) or len(parts) < 2:
        return False
    nested = all(der_items(content) is not None for tag, content in parts if tag == 0x30)
    return nested and {tag for tag, _ in parts} <= {0x02, 0x03, 0x04, 0x30, 0xA0, 0xA1}


def der_size(data: bytes) -> int:
    """Size of the DER item that ``data`` begins with, by its own length field."""
    wide = data[1] - 128 if data[1] > 127 else 0
    return 2 + wide + (int.from_bytes(data[2 : 2 + wide]) if wide else data[1])


def ssh_sizes(data: bytes) -> list[int]:
    """Sizes at which an SSH key may end: after each length-prefixed field but the first.

    An OpenSSH private key has one end, after its private part; none if it is cut off.
    """
    at, ends = 0, []
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
        keys = int.from_bytes(data[at : at + 4])
        at += 4
    while at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4])
        ends.append(at)
    if data.startswith(OPENSSH):
        ends = ends[keys : keys + 1]
    else:
        ends = ends[1:]
    return [end for end in ends if LEAST_KEY_BYTES <= end <= len(data)]


def hex_bytes(text: str) -> bytes:
    """Bytes of a hex text; an odd last digit is left out."""
    return bytes.fromhex(text[: len(text) & ~1])


class Encoding(NamedTuple):
    """How keys are written: where one may start, lines of it, and the bits of a character."""

    start: re.Pattern[str]
    line: re.Pattern[str]
    next_line: re.Pattern[str]
    decode: Callable[[str], bytes]
    bits: int

    @classmethod
    def of(cls, letters: str, starts: str, decode: Callable[[str], bytes], bits: int) -> Encoding:
        # A line of dashes closes a key, though the dash is a letter of one base64 alphabet.
        line_break = r"[ \t]*+(?:\r\n?|\n)[ \t]*+(?!-----)"
        return cls(
            re.compile(f"(?<![{letters}])(?:{starts})"),
            re.compile(f"[{letters}]++"),
            re.compile(f"{line_break}([{letters}]++)"),
            decode,
            bits,
        )


BASE64 = Encoding.of("A-Za-z0-9+/_-", "M[A-P]|AAAA|b3BlbnNzaC1rZXktdjEA", decoded, 6)
HEX_KEY = Encoding.of("A-Fa-f0-9", "30|000000|6[Ff]70656[Ee]7373682[Dd]6[Bb]65792[Dd]763100", hex_bytes, 4)


class Lines:
    """Consecutive lines of one encoding: their joined letters, and where in the text and in these each line starts and ends."""

    def __init__(self, text: str, at: int, encoding: Encoding) -> None:
        self.encoding, self.starts, self.ends = encoding, {}, {}
        parts, size = [], 0
        line = encoding.line.match(text, at)
        while line:
            part = line[line.lastindex or 0]
            parts.append(part)
            self.starts[line.end() - len(part)] = size
            size += len(part)
            self.past = self.ends[size] = line.end()
            line = encoding.next_line.match(text, self.past)
        self.letters = "".join(parts)

    def data(self, first: int, size: int) -> bytes:
        """Up to ``size`` bytes from letter ``first`` on."""
        letters = self.letters[first : first - (-8 * size // self.encoding.bits)]
        # What follows a key may leave a single letter over, which is no byte.
        return self.encoding.decode(letters[:-1] if len(letters) % 4 == 1 else letters)

    def end(self, first: int, size: int) -> int | None:
        """The line end in the text at which ``size`` bytes from letter ``first`` are complete, if there is one."""
        past = first - (-8 * size // self.encoding.bits)
        odd = self.ends.get(past + 1) if self.encoding is HEX_KEY else None
        return self.ends.get(past) or odd

    def key(self, first: int) -> tuple[str, int] | None:
        """Kind and end of the key that starts at letter ``first``."""
        head = self.data(first, LEAST_KEY_BYTES)
        if len(head) < LEAST_KEY_BYTES:
            return None
        if head[0] == 0x30:
            size = der_size(head)
            end = self.end(first, size)
            return ("der_key", end) if end and is_der_key(self.data(first, size)) else None
        private = head.startswith(OPENSSH)
        if not private and not head[4:].startswith(SSH_NAMES):
            return None
        size = 3 << 10
        while True:
            for known in ssh_sizes(self.data(first, size)):
                if end := self.end(first, known):
                    return "ssh_key", end
            if size > len(self.letters) - first:
                # Damaged or cut off, a private key is still one.
                return ("ssh_key", self.past) if private else None
            size *= 2


def keys(text: str, encoding: Encoding) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of all keys in one encoding, each on one line or on several."""
    lines, done = None, 0
    for m in encoding.start.finditer(text):
        at = m.start()
        if at < done:
            continue
        if not lines or at >= lines.past:
            lines = Lines(text, at, encoding)
        if found := lines.key(lines.starts[at]):
            kind, done = found
            yield kind, at, PADDING.match(text, done).end() if encoding is BASE64 else done


def is_token_header(data: bytes) -> bool:
    """Whether bytes are the JSON header of a signed token."""
    try:
        header = json.loads(data)
    except (ValueError, RecursionError):  # the latter by brackets nested thousands deep
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of all secrets, by start and then as KINDS lists them."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [*keys(text, BASE64), *keys(text, HEX_KEY)]
    found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_token_header(decoded(m[1]))]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, found (kind, start, end of each secret, in order).
    Null and empty texts have none. An empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [
                [{"kind": k, "start": s, "end": e} for k, s, e in secrets(text.as_py() or "")] for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND_SCHEMA)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts of plain kinds, their digest and all spans as text."""
    base = F.filter("found", lambda s: s.kind.isin(*BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return secret_spans(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
