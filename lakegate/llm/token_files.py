"""Binary files of token ids in patched frame-of-reference blocks.

A block holds up to ``BLOCK`` ids.  The block's minimum is subtracted, the rest
is packed at the bit width of a chosen percentile, and ids that need more bits
are stored whole in the block's exception list.  An index of block starts at the
end of the file gives random access to any run of ids.

    file   := block* | documents | index | footer
    block  := minimum u32, ids u32, exceptions u32, width u8 | packed bits
              | exception positions u16* | exception values u32*
    footer := offset of documents u64, offset of index u64, ids u64, magic
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.llm.common import saved, text_slices
from lakegate.llm.store import open_file, write_file
from lakegate.llm.tokens import byte_tokenizer

BLOCK = 1 << 14
WIDTH_PERCENTILE = 95
MAGIC = b"LKTOKID1"
_HEAD, _FOOT = struct.Struct("<IIIB"), struct.Struct("<QQQ8s")


def pack_block(ids: np.ndarray, percentile: float = WIDTH_PERCENTILE) -> bytes:
    """One block of up to ``BLOCK`` unsigned 32-bit ids."""
    low = int(ids.min()) if len(ids) else 0
    rest = ids - np.uint32(low)
    width = int(np.percentile(rest, percentile, method="higher")).bit_length() if len(ids) else 0
    odd = np.flatnonzero(rest.astype(np.uint64) >> np.uint64(width))
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    packed = np.packbits(bits, bitorder="little").tobytes()
    return _HEAD.pack(low, len(ids), len(odd), width) + packed + odd.astype("<u2").tobytes() + rest[odd].astype("<u4").tobytes()


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    low, n, exceptions, width = _HEAD.unpack_from(data)
    at = _HEAD.size + (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, at - _HEAD.size, _HEAD.size), count=n * width, bitorder="little")
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :width] = bits.reshape(n, width)
    rest = np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(n).copy()
    where = np.frombuffer(data, "<u2", exceptions, at)
    rest[where] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return rest + np.uint32(low)


class TokenFileWriter:
    """Append documents' ids to an open stream; ``close`` writes the index."""

    def __init__(self, out):
        self.out, self.at, self.starts, self.total = out, 0, [], 0
        self.held, self.size, self.keys, self.lengths = [], 0, [], []

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, key: int | None, ids: bytes) -> None:
        self.keys.append(key)
        self.lengths.append(len(ids) // 4)
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= 64 * BLOCK:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.held), "<u4")
        stop = len(ids) if last else len(ids) // BLOCK * BLOCK
        for a in range(0, stop, BLOCK):
            self.starts.append(self.at)
            self._write(pack_block(ids[a : min(a + BLOCK, stop)]))
        self.total += stop
        self.held = [ids[stop:].tobytes()]
        self.size = len(self.held[0])

    def close(self) -> tuple[int, int]:
        """Finish the file; returns its numbers of documents and ids."""
        self._flush(True)
        documents = self.at
        table = pa.table({"key": pa.array(self.keys, pa.int64()), "length": pa.array(self.lengths, pa.int64())})
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        self._write(zlib.compress(sink.getvalue(), 1))
        index = self.at
        self._write(np.array([*self.starts, documents], "<u8").tobytes())
        self._write(_FOOT.pack(documents, index, self.total, MAGIC))
        return len(self.keys), self.total


class TokenFile:
    """Read runs of ids and the document table of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - _FOOT.size)
        documents, index, self.total, magic = _FOOT.unpack(source.read(_FOOT.size))
        if magic != MAGIC:
            raise ValueError("not a token id file")
        source.seek(documents)
        table = pa.ipc.open_stream(zlib.decompress(source.read(index - documents))).read_all()
        self.keys, self.lengths = table["key"].to_pylist(), table["length"].to_pylist()
        source.seek(index)
        self.starts = np.frombuffer(source.read(size - _FOOT.size - index), "<u8").tolist()

    def block(self, number: int) -> np.ndarray:
        self.source.seek(self.starts[number])
        return unpack_block(self.source.read(self.starts[number + 1] - self.starts[number]))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` up to ``stop`` of the file; only their blocks are read."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first = start // BLOCK
        run = np.concatenate([self.block(b) for b in range(first, (stop - 1) // BLOCK + 1)])
        return run[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's key, first id's place in the file, and ids; each block is read once."""
        held, held_from, number, at = np.zeros(0, np.uint32), 0, 0, 0
        for key, length in zip(self.keys, self.lengths):
            parts = [held[at - held_from :]]
            have = len(parts[0])
            while have < length:
                parts.append(self.block(number))
                number += 1
                have += len(parts[-1])
            held, held_from = np.concatenate(parts) if len(parts) > 1 else parts[0], at
            yield key, at, held[:length]
            at += length


def write_tokens(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode whole texts and write them in ascending ``key`` order, one file per partition.

    Every text (null: empty) is followed by ``end_id``.  Rows that repeat a key
    stay separate documents, ordered by text; a null key comes first.  Returns
    one row per file: part, path, documents, ids and the number of ids in
    earlier files (``base``).  An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer)
        end = int(end_id).to_bytes(4, "little")
        slices = text_slices(batches, "text")
        first = next(slices, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()

        def fill(out):
            writer, batch = TokenFileWriter(out), first
            while batch is not None:
                texts = ["" if t is None else t for t in batch["text"].to_pylist()]
                for k, ids in zip(batch["key"].to_pylist(), encode(texts)):
                    writer.add(k, ids + end)
                batch = next(slices, None)
            return writer.close()

        path, (documents, ids) = write_file(folder, f"part-{part:05d}.tokens", fill)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [documents], "ids": [ids]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    files = saved(ordered.mapInArrow(write, "part long, path string, documents long, ids long"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return saved(files.withColumn("base", F.coalesce(F.sum("ids").over(earlier), F.lit(0))), "token-manifest")


def read_tokens(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Documents of written files: doc_id, start (ids of all documents before it) and ids.

    ``ids`` is binary, little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                with open_file(path) as source:
                    keys, starts, ids, size = [], [], [], 0
                    for key, at, run in TokenFile(source).documents():
                        keys.append(key)
                        starts.append(base + at)
                        ids.append(run.astype("<u4").tobytes())
                        size += len(ids[-1])
                        if size > 4 << 20:
                            yield _documents(keys, starts, ids)
                            keys, starts, ids, size = [], [], [], 0
                    yield _documents(keys, starts, ids)

    spread = files.select("path", "base").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(keys: list, starts: list, ids: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"]
    )
