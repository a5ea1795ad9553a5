"""Byte-level BPE from a file of ranks: encode whole texts, decode ids.

Each match of the split pattern is merged on its own.  A segment tree over the
byte positions keeps the leftmost pair of least rank at its root; a merge changes
the pairs of two live neighbours, so a match of n bytes takes O(n log n) however
long it is.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from lakegate.llm.common import text_slices
from lakegate.llm.tokens import PieceEncoder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MATCHES_REMEMBERED = 300_000
_NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one match: merge the leftmost pair of least rank until no pair has one."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    get = ranks.get
    leaves = [(r << 32 | i) if (r := get(piece[i : i + 2])) is not None else _NONE for i in range(n - 1)]
    tree = [_NONE] * size + leaves + [_NONE] * (size - n + 1)
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1
            if tree[i] == value:
                break
            tree[i] = value

    while (top := tree[1]) != _NONE:
        i = top & 0xFFFFFFFF
        j = after[i]
        end = after[j]
        after[i], before[end] = end, i
        put(j, _NONE)
        rank = get(piece[i : after[end]]) if end < n else None
        put(i, _NONE if rank is None else rank << 32 | i)
        if i:
            h = before[i]
            rank = get(piece[h:end])
            put(h, _NONE if rank is None else rank << 32 | h)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


@functools.lru_cache(maxsize=2)
def rank_encoder(path: str) -> PieceEncoder:
    """An encoder for a file of ranks, shared by the tasks of one worker process."""
    ranks, find, known = read_ranks(path), regex.compile(PATTERN).findall, {}

    def encode(texts: list[str]) -> list[bytes]:
        out = []
        for text in texts:
            ids = []
            for match in find(text):
                got = known.get(match)
                if got is None:
                    got = np.array(merge(match.encode(), ranks), "<u4").tobytes()
                    if len(known) < MATCHES_REMEMBERED and len(match) < 48:
                        known[match] = got
                ids.append(got)
            out.append(b"".join(ids))
        return out

    return PieceEncoder(encode)


def encode(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ids of each whole text as array<int>; a null text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = rank_encoder(ranks)
        for batch in text_slices(batches, text):
            ids = to_ids(["" if t is None else t for t in batch[text].to_pylist()])
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch[key], pa.ListArray.from_arrays(pa.array(ends), values)], [key, "ids"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {dict(docs.dtypes)[key]}, ids array<int>")


def decode(tokens: DataFrame, ranks: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(ranks)
        for batch in batches:
            column = batch[ids]
            found = pieces.take(column.values)
            # The tokens' bytes lie end to end, so a text only needs to know where it starts and ends.
            ends = np.append(np.int32(0), np.cumsum(pc.binary_length(found), dtype=np.int32))
            buffers = [None, pa.py_buffer(ends[column.offsets.to_numpy()]), found.buffers()[2] or pa.py_buffer(b"")]
            texts = pa.Array.from_buffers(pa.binary(), len(column), buffers)
            texts = pc.if_else(column.is_valid(), texts, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, out])

    schema = ", ".join(f"`{n}` {t}" for n, t in [*tokens.dtypes, (out, "binary")])
    return tokens.mapInArrow(run, schema)


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> pa.BinaryArray:
    """The bytes of each id, at the place that the id names; unused ids have none."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())
