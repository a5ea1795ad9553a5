"""Align the tokens of two tokenizers over the same texts, and count which of them go together.

Each distinct text is tokenised and aligned once, however many documents repeat
it: documents are grouped by their full text, pair counts are weighted by the
size of the group, and the results are joined back to the documents.

Tokens of both sides that start and end at the same bytes form a group; within a
group every token of one side is linked with every token of the other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.llm.common import saved, text_slices
from lakegate.llm.tokens import byte_tokenizer, piece_tokenizer

CHUNK_BYTES = 2 << 20
_BITS = 32
_NO_IDS = np.zeros(0, np.uint32)
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass
class Alignment:
    """The measures of several texts (one row each), digests of their groups, and their distinct pairs.

    The pairs of text i, and how often it links them, lie from ``starts[i]`` to ``starts[i + 1]``.
    """

    measures: np.ndarray
    digests: list[str]
    starts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Tokenise texts on both sides and align the tokens of many texts at once, on arrays."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.encoders = byte_tokenizer(byte_level), piece_tokenizer(pieces)
        # The byte-level alphabet writes printing bytes as themselves and the others, in order, from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        named = ((i, b.id_to_piece(i)) for i in range(b.vocab_size()))
        self.tokens = [
            pa.array([bytes(byte.get(c, 0) for c in a.id_to_token(i) or "") for i in range(a.get_vocab_size())], pa.binary()),
            pa.array([bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in named], pa.binary()),
        ]
        self.lengths = [pc.binary_length(side).to_numpy().astype(np.int64) for side in self.tokens]
        # Ids as text with what follows them: more of the same side, or the other side or the next group.
        self.written = [
            [np.array([f"{i}{end}" for i in range(len(side))], object) for end in ends] for side, ends in zip(self.tokens, (",|", ",;"))
        ]

    def encode(self, side: int, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Ids of one side, and whether they give back the texts byte by byte."""
        ids = [np.frombuffer(found, "<u4") for found in self.encoders[side](texts)]
        data = pa.py_buffer(self.tokens[side].take(pa.array(np.concatenate([*ids, _NO_IDS]))).buffers()[2] or b"").to_pybytes()
        stops = np.cumsum([0, *(self.lengths[side][some].sum() for some in ids)]).tolist()
        return ids, [data[i:j] == text.encode() for i, j, text in zip(stops[:-1], stops[1:], texts)]

    def align(self, texts: list[str]) -> Alignment:
        """Align texts, end to end as one stretch of bytes.

        Empty texts, and those that either side does not give back, have no tokens.
        A token that ends where one of the other side does is the last of its group.
        """
        spaced = [f" {text}" for text in texts]
        (a, same_a), (b, same_b) = (self.encode(side, spaced) for side in (0, 1))
        usable = [bool(text) and x and y for text, x, y in zip(texts, same_a, same_b)]
        ids = [[some if ok else _NO_IDS for some, ok in zip(found, usable)] for found in (a, b)]
        sizes = np.array([[len(some) for some in found] for found in ids], np.int64).T.reshape(-1, 2)
        ids = [np.concatenate([*found, _NO_IDS]).astype(np.int64) for found in ids]
        ends = [np.cumsum(self.lengths[side][ids[side]]) for side in (0, 1)]
        last = [_marked(ends[1 - side], ends[side]) for side in (0, 1)]
        group = [np.cumsum(some) - some for some in last]
        n = int(last[0].sum())
        counts = [np.bincount(some, minlength=n) for some in group]

        # Both sides of a group follow each other: a token's place grows by the other side's tokens before it.
        before = [np.append(0, np.cumsum(some)) for some in counts]
        written = np.empty(len(ids[0]) + len(ids[1]), object)
        for side in (0, 1):
            text = np.where(last[side], self.written[side][1][ids[side]], self.written[side][0][ids[side]])
            written[np.arange(len(text)) + before[1 - side][group[side] + side]] = text
        stops = np.append(0, np.cumsum(sizes.sum(axis=1))).tolist()
        digests = [sha256("".join(written[i:j].tolist())[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(stops[:-1], stops[1:])]

        border = np.append(0, group[0] + 1)[np.append(0, np.cumsum(sizes[:, 0]))]  # each text's first group
        links = np.append(0, np.cumsum(counts[0] * counts[1]))[border]
        starts, pairs, times = _pairs(ids, group, n, border)
        return Alignment(np.column_stack([sizes, np.diff(border), np.diff(links)]), digests, starts, pairs, times)


def _marked(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are among ``places``, both ascending and of the same greatest number."""
    marks = np.zeros(int(places[-1]) + 1 if len(places) else 1, bool)
    marks[places] = True
    return marks[values]


def _pairs(ids: list[np.ndarray], group: list[np.ndarray], n: int, border: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of each text and how often it links them.

    Equal tokens of a group are counted before the sides meet, so a long run of
    one character, whose tokens may never end together, gives few pairs.
    """
    (a, m), (b, k) = (np.unique(g << _BITS | i, return_counts=True) for g, i in zip(group, ids))
    owner = b >> _BITS
    first, size = np.searchsorted(owner, np.arange(n)), np.bincount(owner, minlength=n)
    of = a >> _BITS
    repeats = size[of]
    place = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats - first[of], repeats)
    low = (1 << _BITS) - 1
    pairs = np.repeat((a & low) << _BITS, repeats) | b[place] & low
    times = np.repeat(m, repeats) * k[place]
    stops = np.append(0, np.cumsum(repeats))[np.searchsorted(of, border)].tolist()
    starts, found, often = [0], [], []
    for i, j in zip(stops[:-1], stops[1:]):
        order = np.argsort(pairs[i:j])
        some = pairs[i:j][order]
        new = np.flatnonzero(np.append(True, some[1:] != some[:-1])) if j > i else order
        found.append(some[new])
        often.append(np.add.reduceat(times[i:j][order], new) if j > i else order)
        starts.append(starts[-1] + len(new))
    return np.array(starts, np.int32), np.concatenate([*found, pairs[:0]]), np.concatenate([*often, times[:0]])


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_texts(docs: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """One row per distinct text: its digest, its number of copies, measures, and its linked pairs with their times.

    Rows of about ``CHUNK_BYTES`` of text, or one longer text, share a ``chunk``.
    """
    distinct = docs.where(F.length(text) > 0).groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = _aligner(byte_level, pieces), TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, "text", CHUNK_BYTES)):
            found = aligner.align(batch["text"].to_pylist())
            starts = pa.array(found.starts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(batch.num_rows, part << 32 | number)), batch["identity"], batch["copies"],
                    *[pa.array(column) for column in found.measures.T], pa.array(found.digests, pa.string()),
                    pa.ListArray.from_arrays(starts, pa.array(found.pairs)), pa.ListArray.from_arrays(starts, pa.array(found.times)),
                ],
                names,
            )

    names = ["chunk", "identity", "copies", *_MEASURES, "groups_sha256", "pairs", "times"]
    types = dict(identity="binary", groups_sha256="string", pairs="array<long>", times="array<long>")
    schema = ", ".join(f"{name} {types.get(name, 'long')}" for name in names)
    return distinct.withColumn("identity", F.unhex(F.sha2("text", 256))).mapInArrow(run, schema)


def pair_counts(chunks: DataFrame) -> DataFrame:
    """For every id pair: in how many documents it is linked, and whether no other pair of its first id has more."""
    counts = chunks.groupBy("pair").agg(F.sum("documents").alias("documents"))
    same = Window.partitionBy(F.shiftright("pair", _BITS))  # at most one row per token of the second side
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same))


def _weigh(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Add up the counts of the pairs of each text of one chunk."""
    order = np.argsort(found["pair"].to_numpy())
    known = found["pair"].to_numpy()[order]
    lists = texts["pairs"].combine_chunks()
    at = order[np.searchsorted(known, lists.values.to_numpy())] if len(known) else order
    times = texts["times"].combine_chunks().values.to_numpy()
    ends = lists.offsets.to_numpy()
    sums = []
    for value in (found["best"].to_numpy().astype(np.int64), found["documents"].to_numpy()):
        running = np.append(0, np.cumsum(value[at] * times))
        sums.append(pa.array(running[ends[1:]] - running[ends[:-1]]))
    kept = texts.select(["identity", *_MEASURES, "groups_sha256"])
    return kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1])


def align(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures of every document's alignment between a byte-level and a piece tokenizer.

    Returns ``key``, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair no other of the same first id outnumbers), count_sum (over links, the
    number of documents that have the pair) and groups_sha256 (of
    ``a1,a2|b1;a3|b2``).  Null and empty texts, and those that a tokenizer does not
    give back byte by byte, have zeros and an empty string.  Documents that repeat
    a key or a text each get their row.
    """
    texts = saved(align_texts(docs, byte_level, pieces, text), "aligned")
    chunks = texts.select("chunk", "copies", F.explode("pairs").alias("pair"))
    chunks = saved(chunks.groupBy("chunk", "pair").agg(F.sum("copies").alias("documents")), "chunk-pairs")
    found = chunks.select("chunk", "pair").join(pair_counts(chunks), "pair")
    names = [*_MEASURES, "groups_sha256", "n_best", "count_sum"]
    schema = ", ".join(["identity binary", *[f"{n} {'string' if n == 'groups_sha256' else 'long'}" for n in names]])
    measures = saved(texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(_weigh, schema), "alignment")
    rows = docs.select(F.col(key).alias("key"), F.unhex(F.sha2(text, 256)).alias("identity")).join(measures, "identity", "left")
    return rows.select(F.col("key").alias(key), *[F.coalesce(n, F.lit("" if n == "groups_sha256" else 0)).alias(n) for n in names])
