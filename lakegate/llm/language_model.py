"""Score texts with a smoothed word n-gram model run as a weighted backoff automaton.

The automaton's states are the word contexts seen at least twice in training.  A
continuation seen at least twice follows an arc that carries its probability.  Any
other word first takes the failure arc to the next shorter context, which carries the
mass that the longer one gives up, and in the empty context has its discounted share
of the training tokens.  Words never seen share the discounted mass as one unknown word.

No machine holds the whole model: each chunk of texts sends the hashes of its n-grams
to the tasks that add them up, gets back the totals of exactly these, and builds the
part of the automaton that its texts pass through.  Single words are told apart by 62
bits.  The hashes of longer n-grams grow with the logarithm of the table, so that at
every size about one in a million shares its count with another one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import grouped, saved, text_slices
from lakegate.llm.words import sequence_hashes, words

ORDER = 3  # at most 3, as the two highest bits of a key hold the number of words
LEAST = 2  # occurrences in training that make an n-gram an arc, whatever the size of the table
DISCOUNT = 0.6
CHUNK_BYTES = 4 << 20  # of text, or a single longer one
BUCKET_BYTES = 16 << 20  # of text, for each group of n-grams that is added up at once
SPARE_BITS = 20  # of an n-gram's hash, beyond those that number the table's bytes
END = 1  # the hash that stands for the end of a text

_PARCEL = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("given", pa.binary())])
_TOTALS = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("totals", pa.binary()), ("size", pa.int64()), ("tokens", pa.int64())])
_SCORES = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), *((n, pa.int64()) for n in ("n_tokens", "n_known", "train_tokens")), ("base_score", pa.float64()), ("score", pa.float64())]
)


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and where each text starts."""
    found = words(texts)
    return np.insert(found.hashes, found.offsets[1:], np.uint64(END)), found.offsets + np.arange(len(found.offsets))


def _words_in(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(62)


class Chunk:
    """The n-grams of some texts.

    ``kinds`` holds their sorted distinct keys, after a 0 for "none", and ``at[k]`` for
    every token the place there of the n-gram of k + 1 words that ends with it.
    """

    def __init__(self, table: pa.Table, width: int):
        stream, self.starts = token_stream(table["text"].cast(pa.large_string()).combine_chunks())
        sizes = np.diff(self.starts)
        self.trained = np.repeat(~table["held"].to_numpy(), sizes)
        before = np.arange(len(stream)) - np.repeat(self.starts[:-1], sizes)
        keys = np.zeros((ORDER, len(stream)), np.uint64)
        for k in range(ORDER):
            hashes, bits = (sequence_hashes(stream, k + 1), width) if k else (stream, 62)
            keys[k, k:] = hashes >> np.uint64(64 - bits) << np.uint64(62 - bits) | np.uint64(k + 1 << 62)
            keys[k, before < k] = 0
        self.kinds, at = np.unique(np.append(keys.ravel(), np.uint64(0)), return_inverse=True)
        self.at = at[:-1].reshape(keys.shape)

    def counts(self) -> np.ndarray:
        """How often each kind occurs in the texts to learn from."""
        return sum(np.bincount(at, self.trained, len(self.kinds)) for at in self.at)

    def contexts(self, counts: np.ndarray) -> np.ndarray:
        """Which kinds are states of the automaton."""
        return (counts >= LEAST) & (_words_in(self.kinds) < ORDER) & (self.kinds > 0)

    def given_up(self, counts: np.ndarray) -> np.ndarray:
        """What the continuations in the texts to learn from leave to shorter contexts, for each kind as a context."""
        mass = np.zeros(len(self.kinds))
        for shorter, at in zip(self.at[:-1], self.at[1:]):
            left = np.where(counts[at] >= LEAST, DISCOUNT / np.maximum(counts[at], 1), 1.0) * (self.trained & (at > 0))
            mass += np.bincount(shorter[:-1], left[1:], len(self.kinds))
        return mass


class Automaton:
    """The states, arcs and failure arcs that the texts of one chunk pass through.

    An n-gram's number in the chunk names both the arc that its last word takes and the
    state that its words lead to.  State 0 is the empty context, which has an arc for
    every word.
    """

    def __init__(self, chunk: Chunk, counts: np.ndarray, mass: np.ndarray, alone: np.ndarray):
        """``alone`` is the probability of each kind of one word in the empty context."""
        self.at = chunk.at
        times, found, shorter = np.maximum(counts, 1), alone.copy(), np.zeros(len(counts), np.int64)
        for below, at in zip(chunk.at[:-1], chunk.at[1:]):
            place = np.full(len(counts), -1)
            place[at] = np.arange(len(at))
            grams = np.flatnonzero((place >= 0) & (counts >= LEAST))
            where = place[grams]
            context, shorter[grams] = below[where - 1], below[where]
            found[grams] = (counts[grams] - DISCOUNT + mass[context] * found[shorter[grams]]) / times[context]
        with np.errstate(divide="ignore"):  # contexts that end a text are never left
            self.arcs, self.failures = memoryview(np.log10(found)), memoryview(np.log10(mass / times))
        self.seen, self.shorter = (counts >= LEAST).tobytes(), memoryview(shorter)

    def score(self, start: int, stop: int) -> float:
        """Follow the tokens from left to right and add up the log10 weights of all arcs taken."""
        arcs, failures, seen, shorter = self.arcs, self.failures, self.seen, self.shorter
        total, state, depth = 0.0, 0, 0
        for grams in zip(*(at[start:stop].tolist() for at in self.at)):
            gram = grams[depth]
            while depth and not seen[gram]:
                total += failures[state]
                state = shorter[state]
                depth -= 1
                gram = grams[depth]
            total += arcs[gram]
            if depth == ORDER - 1:
                state = shorter[gram]
            elif depth or seen[gram]:
                state = gram
                depth += 1
        return total


def _pack(values: np.ndarray) -> bytes:
    """Eight-byte values as their first bytes, their second ones and so on, each of the eight runs compressed alone."""
    runs = [pa.compress(run, "zstd", asbytes=True) for run in np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)]
    return np.array([len(values), *map(len, runs)], "<u4").tobytes() + b"".join(runs)


def _unpack(data: bytes, kind: type = np.float64) -> np.ndarray:
    size, *lengths = np.frombuffer(data, "<u4", 9).tolist()
    values, at = np.empty((size, 8), np.uint8), 36
    for i, length in enumerate(lengths):
        values[:, i] = np.frombuffer(pa.decompress(data[at : at + length], size, "zstd"), np.uint8)
        at += length
    return values.view(kind).ravel()


def _rounded(masses: np.ndarray) -> np.ndarray:
    """Single precision, so that half of the bytes are zero and take no room."""
    return masses.astype(np.float32).astype(np.float64)


def _parcels(chunk: int, keys: np.ndarray, given: np.ndarray, bits: int) -> pa.RecordBatch:
    """Steps between sorted keys, and the keys' values, cut by the number of words and the next ``bits``."""
    bucket = (keys >> np.uint64(62 - bits)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(keys)] if len(keys) else [0]
    spans = list(zip(cuts[:-1], cuts[1:]))
    columns = [[int(bucket[a]) for a, _ in spans], [chunk] * len(spans), [_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], [_pack(given[a:b]) for a, b in spans]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PARCEL)], schema=_PARCEL)


def _add_up(parcels: pa.Table, exact: bool) -> pa.Table:
    """Answer every parcel of a bucket with the totals of its keys; the first also tells of the bucket's words."""
    keys = [np.cumsum(_unpack(k, np.uint64)) for k in parcels["keys"].to_pylist()]
    kinds, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(at, np.concatenate([_unpack(g) for g in parcels["given"].to_pylist()]))
    totals = np.split(sums[at], np.cumsum([len(k) for k in keys])[:-1])
    seen = sums[_words_in(kinds) == 1]
    rest = [0] * (len(keys) - 1)
    columns = [parcels["chunk"], parcels["bucket"], [_pack(t if exact else _rounded(t)) for t in totals], [int((seen > 0).sum()), *rest], [int(seen.sum()), *rest]]
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, f.type) for c, f in zip(columns, _TOTALS)], schema=_TOTALS)


def _chunked(docs: DataFrame) -> DataFrame:
    """Number runs of ``CHUNK_BYTES`` of text; reading the same stored table again gives the same numbers."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = TaskContext.get().partitionId() << 32, 0
        for piece in text_slices(batches, "text", CHUNK_BYTES // 16):
            if size >= CHUNK_BYTES:
                chunk, size = chunk + 1, 0
            size += piece["text"].nbytes
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array([chunk] * piece.num_rows, pa.int64())], ["id", "text", "held", "chunk"])

    return docs.mapInArrow(number, "id long, text string, held boolean, chunk long")


def _told(answers: pa.Table, about: int) -> np.ndarray:
    """The totals of a chunk's keys, in the order of the keys."""
    rows = sorted((b, t) for a, b, t in zip(*(answers[c].to_pylist() for c in ("about", "bucket", "totals"))) if a == about)
    return np.concatenate([np.zeros(0), *(_unpack(t) for _, t in rows)])


def score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with models learned from the rows that are not held out.

    One row per document: doc_id, held_out, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (add-one unigram model) and
    score (the automaton's log10 probability).  A null text is empty.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(6, math.ceil(math.log2(size / BUCKET_BYTES + 1)))
    width = min(62, size.bit_length() + SPARE_BITS)
    rows = _chunked(docs)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "chunk"):
            chunk = Chunk(table, width)
            yield _parcels(table["chunk"][0].as_py(), chunk.kinds[1:], chunk.counts()[1:], bits)

    def ask_mass(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(texts, width)
        counts = np.append(0.0, _told(answers, 0))
        states = chunk.contexts(counts)
        return pa.Table.from_batches([_parcels(texts["chunk"][0].as_py(), chunk.kinds[states], _rounded(chunk.given_up(counts)[states]), bits)])

    parcel, totals = "bucket long, chunk long, keys binary, given binary", "chunk long, bucket long, totals binary, size long, tokens long"
    add_up = lambda parcels, exact: parcels.groupBy("bucket").applyInArrow(lambda some: _add_up(some, exact), totals)
    counted = saved(add_up(rows.mapInArrow(ask, parcel), exact=True), "ngram-counts")
    size, tokens = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("size", "tokens"))).first()
    counted = counted.select("chunk", "bucket", "totals", F.lit(0).alias("about"))
    left = add_up(rows.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(ask_mass, parcel), exact=False)
    answers = counted.unionByName(left.select("chunk", "bucket", "totals", F.lit(1).alias("about")))
    unknown = DISCOUNT * size / tokens if size else 1.0  # the mass that all seen words give up

    def judge(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(texts, width)
        counts, mass = np.append(0.0, _told(answers, 0)), np.zeros(len(chunk.kinds))
        mass[chunk.contexts(counts)] = _told(answers, 1)
        alone = np.where(counts > 0, (counts - DISCOUNT) / max(tokens, 1), unknown)
        model = Automaton(chunk, counts, mass, alone)
        times, n = counts[chunk.at[0]], np.diff(chunk.starts)
        sums = lambda values: np.add.reduceat(values, chunk.starts[:-1])
        base = sums(np.log10(times + 1)) - n * math.log10(tokens + size + 1)
        scores = np.array([model.score(a, b) for a, b in zip(chunk.starts[:-1].tolist(), chunk.starts[1:].tolist())])
        columns = [n, sums((times > 0).astype(np.int64)), np.full(len(n), tokens), base, scores]
        return pa.table([texts["id"], texts["held"], *map(pa.array, columns)], schema=_SCORES)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(judge, schema)
