"""Byte-level BPE: encoding by a lazily built finite-state transducer, streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly if every two neighbours are the
encoding of their own bytes. So any run of tokens out of an encoding is the encoding of its own
bytes, and once a token is certain, what follows depends only on the bytes after it. Those
pending bytes are the transducer's state. Reading a byte moves to the next state and emits the
tokens on which all continuations agree. States and transitions are worked out when first met
and kept up to a bound; later ones are worked out each time, so memory stays bounded and results
do not depend on it.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

# Contractions, words, numbers and other runs with a leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII characters alone, which the standard library splits faster.
ASCII_SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                       r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
NEVER = 1 << 30  # above all ranks
MAX_TRANSITIONS = 150_000
MAX_PIECES = 120_000
MAX_PAIRS = 80_000
LONGEST_KEPT_PIECE = 40
SLICE_BYTES = 4 << 20  # text encoded before its rows leave the task


class Transducer:
    """Encodes pieces of text by a vocabulary ``ranks`` (token bytes to id, ids by merge order)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = self.split_ascii = regex.compile(pattern).findall
        if pattern == SPLIT_PATTERN:
            self.split_ascii = re.compile(ASCII_SPLIT_PATTERN).findall
        # A tree of all tokens' bytes: the node after each node and byte, the token that ends at a
        # node, and whether a longer one goes on from it. Node 0 is the start of a token.
        self.children: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        for token, number in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(None)
            self.token_at[node] = number
        self.goes_on = bytearray(len(self.token_at))
        for key in self.children:
            self.goes_on[key >> 8] = 1
        self.edges: dict[int, tuple] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        # A state: the bytes after the last certain token, and for each place in them where a coming
        # token may start, the node that its bytes so far lead to and the tokens before it.
        self.states = [(b"", [(0, ())])]
        self.numbers = {b"": 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _edges(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The parts that a token's first and last byte belong to while it is merged, in order.

        Each comes with the rank of the merge that ends it; nothing ends the token itself.
        """
        known = self.edges.get(token)
        if known is None:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            first, last = [], []
            while len(parts) > 1:
                found = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                rank = min(found)
                at = found.index(rank)
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.edges[token] = ([*first, (data, NEVER)], [*last, (data, NEVER)])
        return known

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether two tokens may follow each other: no merge across their border comes first."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self._no_merge_across(left, right)
            if len(self.pairs) < MAX_PAIRS:
                self.pairs[left, right] = known
        return known

    def _no_merge_across(self, left: int, right: int) -> bool:
        ranks, before, after = self.ranks, self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = ranks.get(a + b, NEVER)
            # Of equal merges the one further left comes first.
            if across < a_ends and across <= b_ends and across < NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        pending, places = self.states[state]
        pending += bytes((byte,))
        ahead, whole = [], None
        for node, way in places:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            if whole is None:
                token = self.token_at[node]
                if token is not None and (not way or self._neighbours(way[-1], token)):
                    whole = (*way, token)
            if self.goes_on[node]:
                ahead.append((node, way))
        ahead.append((0, whole))
        sure = 0
        if ahead[0][1]:  # else one token may still take in all pending bytes
            for step in zip(*(way for _, way in ahead)):
                if step.count(step[0]) < len(step):
                    break
                sure += 1
        emitted = whole[:sure]
        if sure:
            pending = pending[sum(len(self.tokens[t]) for t in emitted):]
            ahead = [(node, way[sure:]) for node, way in ahead]
        number = self.numbers.setdefault(pending, len(self.states))
        if number == len(self.states):
            self.states.append((pending, ahead))
        return number, emitted

    def piece(self, text: str) -> list[int]:
        """Token ids of one piece, read byte by byte."""
        state, out, moves, new = 0, [], self.moves, []
        known = len(self.states)
        for byte in text.encode():
            key = state << 8 | byte
            move = moves.get(key)
            if move is None:
                move = moves[key] = self._move(state, byte)
                new.append(key)
            state, emitted = move
            if emitted:
                out += emitted
        out += self.states[state][1][-1][1]
        if new and len(moves) > MAX_TRANSITIONS:  # keep what was met first, most of it is frequent
            for key in new:
                del moves[key]
            for pending, _ in self.states[known:]:
                del self.numbers[pending]
            del self.states[known:]
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, each match of the split pattern encoded by itself."""
        pieces, known = (self.split_ascii if text.isascii() else self.split)(text), self.pieces
        found = [known.get(piece) for piece in pieces]
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    piece = pieces[i]
                    found[i] = ids = array("i", self.piece(piece)).tobytes()
                    if len(known) < MAX_PIECES and len(piece) <= LONGEST_KEPT_PIECE:
                        known[piece] = ids
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray, step: int = 65_536) -> str:
        """Text of a token stream. Tokens may end inside a character; its bytes wait for the rest."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        text = [machine.decode(b"".join(map(self.tokens.__getitem__, ids[i:i + step].tolist())))
                for i in range(0, len(ids), step)]
        return "".join(text) + machine.decode(b"", True)


@lru_cache(maxsize=2)
def transducer(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Transducer:
    """The transducer for the content of a rank file: lines of base64 token and rank."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return Transducer({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


def _slices(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A batch and its texts in parts of about ``SLICE_BYTES``, a longer text alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        part = texts[start:end].to_pylist()
        yield batch.slice(start, end - start), [(t or b"").decode("utf-8", "replace") for t in part]


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN,
                     decoded: str | None = None) -> DataFrame:
    """``docs`` with a last column ``ids`` (array<int>) of token ids for the whole ``text``.

    ``decoded`` names a further column for the text that the ids stand for, which costs less here
    than by ``decoded_text`` later. Null and empty texts have no ids and decode to an empty text.
    Existing columns of these names are replaced; all others stay.
    """
    kept = docs.drop("ids", *([decoded] if decoded else []))
    schema = StructType(list(kept.schema.fields)).add("ids", ArrayType(IntegerType()))
    if decoded:
        schema = schema.add(decoded, StringType())
    at = kept.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(rank_file, pattern)
        for batch in batches:
            for rows, texts in _slices(batch, batch.column(at).cast(pa.binary())):
                gc.disable()  # else it walks over all states again and again
                try:
                    ids = [machine.encode(text) for text in texts]
                finally:
                    gc.enable()
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [*rows.columns, pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                if decoded:
                    columns.append(pa.array([machine.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        pa.default_memory_pool().release_unused()  # the process goes on with other tasks

    return kept.mapInArrow(encode, schema)


def decoded_text(ids: Column, rank_file: bytes) -> Column:
    """The text that a column of token ids stands for; null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        machine = transducer(rank_file)
        return pd.Series(["" if x is None else machine.decode(x) for x in column], dtype=object)

    return decode(ids)
