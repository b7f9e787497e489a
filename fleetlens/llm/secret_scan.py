"""Finds secrets in texts: keywords first, anchored patterns near them, checksums last.

One Aho-Corasick pass finds all keywords; a pattern is tried only where one of its keywords
starts. Tokens that carry a checksum of their own count only if it is right. Long hexadecimal
runs have no keyword and are searched for directly.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those after the prefix."""
    body, check = token[token.index("_") + 1:-6], token[-6:]
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == check


# Kind: keywords (small letters), pattern to match where one starts, and what a match must meet.
# A match that fails is dropped, but its characters can't start another of the same kind.
KEYED = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII),
               lambda m: len(m[2]) >= 6),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "checked": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
                re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: checksum_holds(m[0])),
    "key": (("-----begin ",), re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"), lambda m: True),
}
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "checked", "key"]
LOWER = {c: c + 32 for c in range(65, 91)}


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (words, _, _) in KEYED.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets, by start and then by the order of KINDS."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = text.translate(LOWER)
    starts: dict[str, list[int]] = {}
    for last, (kind, size) in _keywords().iter(lowered):
        starts.setdefault(kind, []).append(last + 1 - size)
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    for kind, places in starts.items():
        _, pattern, holds = KEYED[kind]
        free = 0
        for place in sorted(places):
            match = pattern.match(text, place) if place >= free else None
            if match:
                free = match.end()
                if holds(match):
                    found.append((kind, *match.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: array of ``kind, start, end`` (code points, end exclusive).

    Null and empty texts have none. An existing ``secrets`` column is replaced.
    """
    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in
                           find_secrets((t or b"").decode("utf-8", "replace"))] for t in texts], dtype=object)

    return docs.withColumn("secrets", find(F.col("text").cast("binary")))
