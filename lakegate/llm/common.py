"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.session import fresh_dir

ROW = "_row"
SLICE_BYTES = 4 << 20


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts lineage like a checkpoint, is stored column-wise and compressed, and
    gives the optimizer the true size for its join choices.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row(df: DataFrame) -> DataFrame:
    """Add ``_row``, which tells apart rows that repeat every column.

    The number follows the file splits of the scan below, so reading the same
    stored table twice, or again after a lost executor, gives the same numbers.
    """
    return df.withColumn(ROW, F.monotonically_increasing_id())


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds about ``limit`` bytes of text, or a single longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        start, n = 0, batch.num_rows
        while start < n:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of equal ``key`` in a stream sorted by it, joined across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows with equal keys side by side in one partition, in key order."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def join_texts(texts: DataFrame, found: DataFrame, on: str = ROW, how: str = "inner") -> DataFrame:
    """Join results about rows to their texts by shuffling both, with the same plan at every size."""
    return texts.join(found.hint("merge"), on, how)
