"""Byte-level BPE by a lazily built finite-state transducer, and its streaming inverse.

A token sequence is what BPE gives for its bytes exactly if each two neighbouring tokens are
what BPE gives for theirs.  So the merges compile into a transducer whose state is the last token,
with an arc for each token that may follow it.  Any text has one path through it.  An arc is
worked out when a text first needs it and remembered.  Longer arcs are tried first, and one that
leads nowhere is given up after a lookahead of a few tokens.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.text_units import Memo, looked_up, text_parts

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes the bytes of one pre-token; a token's id is its merge rank."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 400_000):
        self.ranks, self.max_arcs = ranks, max_arcs
        self.longest = max(map(len, ranks))
        self.sides: dict[bytes, tuple | None] = {}
        self.arcs: dict[tuple[bytes | None, bytes], bool] = {}

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts that BPE merges last to make the token; another number if it never makes it."""
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            rank, k = min((self.ranks.get(a + b, len(self.ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _edges(self, token: bytes) -> tuple[list, list] | None:
        """The parts at the token's left and at its right end while it is merged, each with the rank that
        absorbs it; None if BPE never makes the token."""
        if token not in self.sides:
            halves = self._halves(token)
            if len(halves) == 1:
                self.sides[token] = [(token, len(self.ranks))], [(token, len(self.ranks))]
            elif len(halves) == 2 and all(map(self._edges, halves)):
                own, end = self.ranks[token], [(token, len(self.ranks))]
                self.sides[token] = tuple([(part, min(until, own)) for part, until in self._edges(half)[side]] + end
                                          for side, half in enumerate(halves))
            else:
                self.sides[token] = None
        return self.sides[token]

    def may_follow(self, before: bytes | None, token: bytes) -> bool:
        """Whether BPE keeps both tokens whole and apart: no two parts that meet at the border are merged
        before one of them is absorbed.  Of equal ranks the left pair goes first."""
        rights = self._edges(token)
        if before is None or rights is None:
            return rights is not None
        return not any(self.ranks.get(left + right, len(self.ranks)) < min(left_until, right_until + 1)
                       for left, left_until in self._edges(before)[1] for right, right_until in rights[0])

    def encode(self, data: bytes) -> list[int]:
        ranks, arcs = self.ranks, self.arcs
        if len(arcs) > self.max_arcs:
            arcs.clear()
        path, last, at, end = [], None, 0, len(data)
        size, dead = min(self.longest, end), set()
        while at < end:
            while size:
                token = data[at:at + size]
                if token in ranks and at + size not in dead:
                    fits = arcs.get((last, token))
                    if fits is None:
                        fits = arcs[last, token] = self.may_follow(last, token)
                    if fits:
                        break
                size -= 1
            if size:
                path.append(token)
                last, at = token, at + size
                size = min(self.longest, end - at)
            else:  # no arc leads on from here: give up the last token for a shorter one
                dead.add(at)
                size = len(path.pop())
                at -= size
                size -= 1
                last = path[-1] if path else None
        return [ranks[token] for token in path]


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> Memo:
    """Units of a text -> ids as bytes; one for each file in a worker process."""
    transducer, split = Transducer(read_ranks(path)), regex.compile(SPLIT)

    def encode(new: list[bytes]) -> list[bytes]:
        gc.disable()  # the arcs are many and stay: looking for garbage among them takes much of the time
        try:
            return [array("i", [t
                                for piece in split.findall(unit.decode())
                                for t in transducer.encode(piece.encode())]).tobytes() for unit in new]
        finally:
            gc.enable()

    return Memo(encode)


def _share(docs: DataFrame, path: str) -> str:
    """Send the rank file to the executors; gives the name under which tasks find it."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` without its text, with the token ids of each whole text as ``ids_col`` (array of int).

    A NULL or empty text has no ids.  The split pattern separates a text into pieces, and each is
    encoded for itself; strings of special tokens are ordinary text.  A column named ``ids_col``
    is replaced.
    """
    name = _share(docs, ranks_path)
    kept = docs.drop(ids_col)
    rest = [c for c in kept.columns if c != text_col]

    def run(batches):
        memo = _encoder(SparkFiles.get(name))
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                parts, firsts = text_parts(batch.column(text_col))
                ids, places = looked_up(parts, memo)
                ends = (places[firsts] // 4).astype(np.int32)
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + [pa.ListArray.from_arrays(ends, flat)],
                                                 rest + [ids_col])

    schema = kept.select(*[F.col(f"`{c}`") for c in rest], F.array().cast("array<int>").alias(ids_col)).schema
    return kept.mapInArrow(run, schema)


class StreamDecoder:
    """Text from token ids as they arrive; the bytes of an unfinished character wait for the next ids."""

    def __init__(self, tokens: pa.Array):
        self.tokens, self.utf8 = tokens, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: pa.Array, last: bool = False) -> str:
        data = self.tokens.take(ids)
        offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + len(data) + 1]
        return self.utf8.decode(memoryview(data.buffers()[2] or b"")[offsets[0]:offsets[-1]] if len(data) else b"", last)


@functools.lru_cache(maxsize=2)
def _tokens(path: str) -> pa.Array:
    """The bytes of each token, at the place of its id."""
    ranks = read_ranks(path)
    table = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids", text_col: str = "text",
           step: int = 65_536) -> DataFrame:
    """``encoded`` with the text of each row's ids as ``text_col``, decoded ``step`` ids at a time.

    No ids or NULL give an empty text; bytes that are no UTF-8 give U+FFFD.
    """
    name = _share(encoded, ranks_path)
    rest = encoded.drop(text_col)

    def text_of(ids: pa.Array, tokens: pa.Array) -> str:
        stream = StreamDecoder(tokens)
        return "".join(stream.feed(ids[k:k + step]) for k in range(0, len(ids), step)) + stream.feed(ids[:0], last=True)

    def run(batches):
        tokens = _tokens(SparkFiles.get(name))
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = [text_of(row.values, tokens) if row.is_valid else "" for row in batch.column(ids_col)]
                yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(texts, pa.string())],
                                                 batch.schema.names + [text_col])

    return rest.mapInArrow(run, rest.withColumn(text_col, F.lit("")).schema)
