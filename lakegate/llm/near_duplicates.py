"""Near-duplicate documents by MinHash bands, odd sketches and a check on full shingle sets.

Documents with equal shingle sets count as one set from the start.  Sets that
agree in one of 28 bands of four MinHash values meet in a bucket.  There an odd
sketch, the parity bitmap of 4096 MinHash samples, estimates each similarity from
the population count of an exclusive or, and pairs that may reach the threshold
are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import ROW, by_key, grouped, join_texts, saved, text_slices, with_row
from lakegate.llm.components import components
from lakegate.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 28, 4  # a pair at similarity 0.75 shares no band once in 40,000 times
SAMPLES, SKETCH_BITS = 4096, 8192
BLOCK_SETS, BLOCK_SHINGLES = 4096, 4 << 20

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, BANDS * BAND_ROWS + 1001, dtype=np.uint64))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A key for each band of each non-empty hash set; equal keys mean equal MinHash values."""
    hashes, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        band = i // BAND_ROWS
        keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(hashes * factor + shift, starts) + np.uint64(i))
    return keys


def odd_sketch(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Parity bitmap of a sorted hash set's samples, and their number.

    A sample is the least hash in one of ``SAMPLES`` equal ranges of values, which
    comes first there as the set is sorted.  Each sample flips one bit.
    """
    ranges = hashes >> np.uint64(65 - SAMPLES.bit_length())
    first = np.ones(len(hashes), bool)
    first[1:] = ranges[1:] != ranges[:-1]
    bits = (mix(hashes[first]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    parity = np.bincount(bits, minlength=SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(parity).view(np.uint64), len(bits)


def expected_matches(similarity: float, sizes: np.ndarray) -> np.ndarray:
    """Samples that two sets of so many shingles together share at a similarity."""
    return SAMPLES * similarity * -np.expm1(-sizes / ((1 + similarity) * SAMPLES))


def shared_hashes(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def spanning_links(sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of links connect, at most one per set.

    Walks from set to set and compares each only with those not reached yet.  The
    sketches leave out pairs that are surely too different.
    """
    made = [odd_sketch(s) for s in sets]
    sketches, samples = np.array([m[0] for m in made]), np.array([m[1] for m in made])
    sizes, left, links = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        i = queue.pop()
        apart = np.bitwise_count(sketches[i] ^ sketches[left]).sum(axis=1, dtype=np.int64)
        apart = -SKETCH_BITS / 2 * np.log1p(-np.minimum(2 * apart / SKETCH_BITS, 0.999))
        both = sizes[i] + sizes[left]
        # Four standard errors: samples that fall into one range, or chance among full ranges.
        error = 4 * np.sqrt(np.minimum((both / 1.75) ** 2 / (2 * SAMPLES), SAMPLES / 4)) + 3
        near = (samples[i] + samples[left] - apart) / 2 >= expected_matches(min_percent / 100, both) - error
        reached = np.zeros(len(left), bool)
        for at in np.flatnonzero(near).tolist():
            shared = shared_hashes(sets[i], sets[left[at]])
            reached[at] = 100 * shared >= min_percent * (sizes[i] + sizes[left[at]] - shared)
        links += [(i, j) for j in left[reached].tolist()]
        queue += left[reached].tolist()
        left = left[~reached]
    return links


def _fingerprints(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch["text"], SHINGLE_WORDS)
            full = [i for i, s in enumerate(sets) if len(s)]
            ids, bands = [None] * len(sets), [None] * len(sets)
            for i, keys in zip(full, band_keys([sets[i] for i in full]).view(np.int64) if full else []):
                both = np.array([sets[i].sum(), mix(sets[i]).sum()], np.uint64) + np.uint64(len(sets[i]))
                ids[i], bands[i] = int(mix(mix(both[:1]) + both[1:]).view(np.int64)[0]), keys
            sizes = pa.array([len(s) for s in sets], pa.int64())
            columns = [batch[ROW], batch["id"], sizes, pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [ROW, "id", "n_shingles", "set_id", "bands"])

    return rows.mapInArrow(run, f"{ROW} long, id long, n_shingles long, set_id long, bands array<long>")


def _buckets(sets: DataFrame) -> DataFrame:
    """``bucket`` and ``_row`` of sets that share a band.

    Close copies meet in many bands, and one bucket of each membership is enough.
    A large bucket is cut into blocks, and each pair of its blocks is a bucket of
    its own, so every pair of sets still meets.
    """
    keyed = sets.select("set_id", ROW, "n_shingles", F.explode("bands").alias("band"))
    members = F.sum(F.col("set_id").cast("decimal(38,0)")).alias("members")
    bands = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), members, F.sum("n_shingles").alias("size")).where("n > 1")
    bands = bands.groupBy("n", "members", "size").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    placed = keyed.join(bands.select("band", blocks.alias("blocks")), "band")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(ROW, "set_id", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))


def _links(texts: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) of set ids that connect all linked sets of each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "bucket"):
            sets = [s for b in text_slices(group.to_batches(), "text") for s in shingle_sets(b["text"], SHINGLE_WORDS)]
            links = spanning_links(sets, min_percent)
            if links:
                a, b = group["set_id"].to_numpy()[np.array(links)].T
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    return by_key(texts, "bucket").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``min_percent``.

    One row per document: _row (see ``with_row``), doc_id, n_shingles,
    component_id (the smallest id in the group) and first (true for exactly one
    row of each group).  A text's set holds its distinct five-word shingles, or all
    its words as one if it has fewer.  Texts without words, or null, are linked with
    nothing.  Rows that repeat a key are documents of their own; null keys come last.
    """
    rows = with_row(docs.select(F.col(key).alias("id"), F.col(text).alias("text")))
    prints = saved(_fingerprints(rows), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("unknown"), "id", ROW)
    one = prints.where("set_id is not null").groupBy("set_id").agg(F.min(order).alias("least"))
    chosen = saved(one.select("set_id", "least", F.col(f"least.{ROW}").alias(ROW)), "sets")
    buckets = saved(_buckets(prints.drop("set_id", "id").join(chosen.select("set_id", ROW), ROW)), "buckets")
    links = _links(join_texts(rows.select(ROW, "text"), buckets), min_percent)

    roots = saved(components(links), "components")
    rooted = chosen.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("head"))
    heads = saved(rooted.join(groups, "root").select("set_id", "head"), "heads")
    found = prints.select(ROW, "id", "n_shingles", "set_id").join(heads, "set_id", "left")
    return found.select(
        ROW,
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
        F.coalesce(F.col(f"head.{ROW}") == F.col(ROW), F.lit(True)).alias("first"),
    )
