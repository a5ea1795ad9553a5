"""Pack token sequences of one capacity with harmonic classes and no padding.

A document is cut into pieces of capacity, capacity/2, capacity/4, ... tokens by
the binary form of its length.  Pieces of capacity/k tokens form the class 1/k,
whose bins take exactly k pieces each.  A piece's bin and place therefore follow
from its number within the class alone: workers number their pieces
independently, and one small table of counts shifts the numbers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.llm.common import saved, text_slices
from lakegate.llm.tokens import byte_tokenizer

CAPACITY = 2048


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of a document: full sequences first, then halving powers of two."""
    whole, rest = divmod(length, capacity)
    return [capacity] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``capacity`` tokens, a power of two.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32 (unsigned, of little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id and offset in the sequence; ``with_ids`` adds the piece's ids as
    binary.  A null text is empty and holds the end id alone; rows that repeat a
    key stay separate documents; no rows give no pieces.  Every sequence is full
    but for at most log2(capacity) per class, whose lengths are powers of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "number", *(["ids"] if with_ids else [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer)
        end = int(end_id).to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), {}
        for batch in text_slices(batches, "text"):
            rows = []
            texts = ["" if t is None else t for t in batch["text"].to_pylist()]
            for doc, ids in zip(batch["key"].to_pylist(), encode(texts)):
                ids = memoryview(ids + end)
                total, start = len(ids) // 4, 0
                for length in cuts(total, capacity):
                    number = seen.get(length, 0)
                    seen[length] = number + 1
                    piece = ids[4 * start : 4 * (start + length)]
                    row = (doc, start, length, zlib.crc32(piece), total, part, number)
                    rows.append((*row, bytes(piece)) if with_ids else row)
                    start += length
            columns = zip(*rows)
            kinds = [pa.int64()] * 7 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    pieces = saved(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema), "pieces")
    return assign(pieces, capacity).drop("part", "number")


def assign(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces numbered from 0 within each (part, length).

    ``length`` divides ``capacity`` and both are powers of two.  A class of n
    pieces, k to a bin, fills n div k bins; the rest r goes into one sequence for
    each set bit of r, so these have power-of-two lengths as well.
    """
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy("length")
    shifts = counts.select(
        "length", "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"), F.sum("_n").over(everywhere).alias("_all")
    )
    per_bin, place = F.lit(capacity).cast("long") / F.col("length"), F.col("_shift") + F.col("number")
    placed = pieces.join(shifts, ["length", "part"]).withColumns({"_k": per_bin.cast("long"), "_g": place})
    placed = placed.withColumns({"_bins": F.expr("_all div _k"), "_r": F.expr("_all % _k")})
    placed = placed.withColumn("_t", F.expr("_g - _bins * _k"))
    # The highest bit where a left-over piece's number differs from their count names its sequence.
    placed = placed.withColumn("_bit", F.expr("case when _t >= 0 then length(bin(_t ^ _r)) - 1 end"))
    level = F.expr("length(bin(length)) - 1")
    in_class = F.expr("case when _t >= 0 then _bins + _bit else _g div _k end")
    within = F.expr("case when _t >= 0 then _t & (shiftleft(1L, _bit) - 1) else _g % _k end")
    return placed.withColumns(
        {"sequence_id": in_class * 64 + level, "offset": within * F.col("length")}
    ).drop("_shift", "_all", "_k", "_g", "_bins", "_r", "_t", "_bit")
