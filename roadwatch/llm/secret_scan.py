"""Credentials in text, found by pattern and by decoding what looks encoded.

Patterns report assignments (``password=...``), cloud access keys and long hexadecimal strings.
Other candidates are reported only once their structure is confirmed: a signed token's header must
decode to JSON that names an algorithm, and base64 or hexadecimal data must hold a private key
whose nested lengths add up, or text that itself holds a credential.  Such data may be wrapped over
lines, whose ends may be written as escapes, as in JSON and source code.

A null or empty text has no credentials.  Repeated rows get equal results, an empty table gives an
empty result, and a column named like a result column is replaced by it.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import count_kind, joined_spans, read_table, sha256_hex, texts

PATTERN_KINDS = ["assign", "access", "hex"]
# private_key: an encoded or armoured key, or a key file; signed_token: a signed JSON token; encoded: a credential in encoded text.
KINDS = [*PATTERN_KINDS, "private_key", "signed_token", "encoded"]
DECODE_DEPTH = 3

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{16,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
# Encoded data starts after any other character; the letter of an escape such as \n isn't part of it.
_START = r"(?:(?<![A-Za-z0-9+/_\\-])|(?<=\\)(?![nrt])|(?<=\\[nrt]))"
_ENCODED = re.compile(_START + r"[A-Za-z0-9+/_-]{24,}={0,2}")
_LINE_END = r"[\x20\t]*(?:\r?\n|\r|\\+r\\+n|\\+[nr])[\x20\t]*"
_BREAK = re.compile(_LINE_END)
_WRAPPED = re.compile(_START + rf"[A-Za-z0-9+/_-]{{20,}}+(?:{_LINE_END}[A-Za-z0-9+/_-]++)+={{0,2}}")
_ARMOUR = "-----BEGIN "
_ARMOURED = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----")
_CHECKSUM = re.compile(r"\n=[A-Za-z0-9+/]{4}$")
_PUTTY = "PuTTY-User-Key-File-"
_PUTTY_LINES = rf"([0-9]+){_LINE_END}((?:[A-Za-z0-9+/=]++{_LINE_END})++)"
_PUTTY_FILE = re.compile(
    rf"{_PUTTY}[0-9]: ([a-z0-9@.-]+){_LINE_END}Encryption: [a-z0-9-]+{_LINE_END}Comment: [^\r\n\\]*+{_LINE_END}Public-Lines: {_PUTTY_LINES}"
    rf"(?:(?:Key-Derivation|Argon2-[A-Za-z]+): [A-Za-z0-9]+{_LINE_END})*+Private-Lines: {_PUTTY_LINES}Private-(?:MAC|Hash): [0-9a-f]+")
_ESCAPED_CHAR = re.compile(r"\\+u00([0-9A-Fa-f]{2})")
_ESCAPED_BREAK = re.compile(r"\\+r\\+n|\\+[nr]")
_LITERAL_JOINT = re.compile(r"""["']\s*[+.,]?\s*["']""")

# Every access key, hexadecimal string, token and encoded run has this many of these characters in a row.
_RUN = b"x" * 20
_RUN_BYTES = bytes(120 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=.-" else 32
                   for b in range(0x80)) + b" " * 0x80


def _der_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER item at ``at``; None if its length doesn't fit."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start:start + size], "big"), start + size
    return (tag, start, start + length) if start + length <= len(data) else None


def _der_tags(data: bytes) -> list[int] | None:
    """Tags inside the one sequence that ``data`` consists of; None unless all lengths add up."""
    outer = _der_item(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return None
    tags, at = [], outer[1]
    while at < outer[2]:
        item = _der_item(data, at)
        if not item:
            return None
        tags.append(item[0])
        at = item[2]
    return tags


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: RSA, DSA, elliptic-curve, PKCS#8 (also encrypted) or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 < len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16
    tags = _der_tags(data)
    if not tags or len(data) < 32:
        return False
    number, octets, sequence = 0x02, 0x04, 0x30
    return (len(tags) in (6, 9) and set(tags) == {number} or tags[:2] == [number, octets]
            or tags[:3] == [number, sequence, octets] or tags == [sequence, octets])


def is_pgp_private_key(data: bytes) -> bool:
    """Whether the bytes are PGP packets whose lengths add up, beginning with a secret key."""
    tags, at = [], 0
    while at < len(data):
        head, first = data[at], int.from_bytes(data[at + 1:at + 2])
        if head & 0xC0 == 0xC0:
            tag, known = head & 0x3F, first < 224 or first == 255
            start, size = (1, 1) if first < 192 else (1, 2) if first < 224 else (2, 4)
        else:
            tag, known = head >> 2 & 0x0F, head & 0x80 and (head & 3) < 3
            start, size = 1, 1 << (head & 3)
        length = int.from_bytes(data[at + start:at + start + size])
        if head & 0x40 and size == 2:
            length += 192 - (192 << 8)
        if not known:
            return False
        tags.append(tag)
        at += start + size + length
    return at == len(data) and tags[:1] == [5]


def _from_base64(text: str) -> bytes | None:
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _decoded(text: str) -> list[bytes]:
    found = [_from_base64(text)]
    if len(text) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", text):
        found.append(bytes.fromhex(text))
    return [data for data in found if data]


def _is_token_header(text: str) -> bool:
    try:
        header = json.loads(_from_base64(text) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _holds_credential(data: bytes, depth: int) -> bool:
    """Whether decoded data is readable text in which a credential other than bare hexadecimals stands."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return False
    readable = all(c.isprintable() or c in "\t\r\n" for c in text)
    return readable and any(kind != "hex" for kind, _, _ in find_secrets(text, depth - 1))


def _unescaped(text: str) -> str:
    """Text of string literals in JSON or source code, with real line ends."""
    text = _ESCAPED_CHAR.sub(lambda m: chr(int(m[1], 16)), text)
    return _LITERAL_JOINT.sub("", _ESCAPED_BREAK.sub("\n", text)).replace("\\", "")


def _armoured_keys(text: str) -> list[tuple[str, int, int]]:
    found = []
    for begin in _ARMOURED.finditer(text):
        close = f"-----END {begin[1]}-----"
        end = text.find("-----", begin.end())
        if end < 0 or not text.startswith(close, end):
            continue
        # Header lines such as "DEK-Info: ..." end with an empty line.
        body = re.split(r"\r?\n\r?\n", _unescaped(text[begin.end():end]).strip())[-1]
        data = _from_base64("".join(_CHECKSUM.sub("", body).split()))
        encrypted = "ENCRYPTED" in text[begin.start():end]
        if data and (encrypted or is_private_key(data) or is_pgp_private_key(data)):
            found.append(("private_key", begin.start(), end + len(close)))
    return found


def _putty_keys(text: str) -> list[tuple[str, int, int]]:
    """Key files of PuTTY whose stated numbers of lines are right, and whose public part names the key's algorithm."""
    found = []
    for m in _PUTTY_FILE.finditer(text):
        public, private = (_BREAK.sub("\n", part).split() for part in (m[3], m[5]))
        name = m[1].encode()
        if (len(public), len(private)) == (int(m[2]), int(m[4])) and (_from_base64("".join(public)) or b"").startswith(len(name).to_bytes(4) + name):
            found.append(("private_key", *m.span()))
    return found


def _joined_lines(text: str) -> Iterator[tuple[str, int, int]]:
    """Consecutive encoded lines as one string, with their start and end in the text; long ones first.

    Wrapped data has lines of one length; only its first line, after a name, and its last may be
    shorter.  Other lines next to it can look encoded too, so it is also tried without them.
    """
    for run in _WRAPPED.finditer(text):
        edges = [run.start(), *(at for m in _BREAK.finditer(text, *run.span()) for at in m.span()), run.end()]
        lines = list(zip(edges[::2], edges[1::2]))
        sizes = [end - start for start, end in lines]
        changes = [0, *(i for i in range(1, len(lines)) if sizes[i] != sizes[i - 1]), len(lines)]
        parts = {(a, b) for i, j in pairwise(changes) for a in (i - 1, i) for b in (j, j + 1) if a >= 0 and b <= len(lines) and b - a > 1}
        for a, b in sorted(parts | {(0, len(lines))}, key=lambda part: (part[0] - part[1], part)):
            yield "".join(text[start:end] for start, end in lines[a:b]), lines[a][0], lines[b - 1][1]


def find_secrets(text: str, depth: int = DECODE_DEPTH) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each credential, by start and then by the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if _ARMOUR in text:
        found += _armoured_keys(text)
    if _PUTTY in text:
        found += _putty_keys(text)
    if _RUN in text.encode("utf-8", "surrogatepass").translate(_RUN_BYTES):
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if _is_token_header(m[1])]
        whole = [(start, end) for kind, start, end in found if kind == "private_key"]
        for value, start, end in chain(_joined_lines(text), ((m[0], *m.span()) for m in _ENCODED.finditer(text))):
            if any(a < end and start < b for a, b in whole):
                continue
            for data in _decoded(value):
                kind = "private_key" if is_private_key(data) else "encoded" if depth > 0 and _holds_credential(data, depth) else None
                if kind:
                    found.append((kind, start, end))
                    whole.append((start, end))
                    break
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets_column(text: Column | str) -> Column:
    """The credentials of each text, as an array of kind, start and end in code points."""
    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def of(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts(column)], kind)

    return of(text)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``secrets``."""
    return docs.withColumn("secrets", secrets_column(F.col(text)))


def remove_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """``docs`` with each credential in the text replaced by ``mask``; other texts stay as they are."""
    @F.arrow_udf("string")
    def masked(column: pa.Array) -> pa.Array:
        def clean(value: str) -> str:
            parts, done = [], 0
            for _, start, end in find_secrets(value):
                if start >= done:
                    parts += [value[done:start], mask]
                done = max(done, end)
            return "".join(parts) + value[done:]

        return pa.array([clean(t) if known else None for t, known in zip(texts(column), column.is_valid().to_pylist())], pa.string())

    return docs.withColumn(text, masked(F.col(text)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many credentials of each pattern, a digest of their places, and all places."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(PATTERN_KINDS))
    counts = [count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, sha256_hex(joined_spans(by_pattern)).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))
