"""Repeated passages: every run of bytes that a text shares with another place.

Strings of ``span`` bytes are compared by content, across the whole table:

1. Each string is named after the leftmost of its inner runs of bytes with the
   least hash.  Equal strings get equal names, and neighbouring strings mostly
   share one such run, so a text becomes a few stretches of strings, about one per
   70 bytes.  No two strings of one stretch are equal.
2. Stretches whose name occurs once hold no repeat.  Stretches that equal another
   one byte for byte are repeated as a whole.
3. In the rest, one copy of each, all strings are ranked by their ``span`` bytes.
   Strings of equal rank are equal, so one is repeated if it has such a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import ROW, grouped, join_texts, saved, text_slices, with_row
from lakegate.llm.words import mix, powers, text_bytes

SPAN = 200
SUFFIX_BYTES = 2 << 20
_UPPER = np.uint64(0xFFFFFFFF00000000)


def stretches(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings with one name: text number, start in the text, strings, name and content hash."""
    inner = max(1, span * 28 // 100)
    n, width = len(data) - span + 1, span - inner + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down[: len(data)], out=sums[1:])
    hashes = mix((sums[inner:] - sums[:-inner]) * up[: len(data) - inner + 1])
    # The upper half ranks the inner runs and the lower half holds their places, so the leftmost of equal ones wins.
    least = (hashes & _UPPER) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size : width - size + n])
    text = np.searchsorted(offsets, np.arange(n), "right") - 1
    inside = np.arange(n) + span <= offsets[text + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    ends = np.append(np.flatnonzero(new | ~inside), n)
    stops = ends[np.searchsorted(ends, starts, "right")]
    content = mix((sums[stops + span - 1] - sums[starts]) * up[starts] + (stops - starts).astype(np.uint64))
    names = hashes[(least[starts] & ~_UPPER).astype(np.int64)]
    return text[starts], starts - offsets[text[starts]], stops - starts, names.view(np.int64), content.view(np.int64)


def repeated_strings(data: np.ndarray, starts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the strings at ascending ``starts`` have an equal one before them, and which one after them.

    Ranks of ever longer prefixes are doubled up to ``span`` bytes.  Strings of one
    rank are equal and stay in the order of their positions, so an earlier copy is
    the neighbour above and a later one the neighbour below.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(span, np.uint8)]).astype(np.uint64)
    rank, length = padded[:n].copy(), 1
    while length < min(8, span):
        rank = (rank << np.uint64(8)) | padded[length : length + n]
        length += 1
    rank = np.unique(rank, return_inverse=True)[1]
    while length < span:
        step = min(length, span - length)
        further = np.zeros(n, np.int64)
        further[: n - step] = rank[step:] + 1
        rank, length = np.unique(rank * (n + 1) + further, return_inverse=True)[1], length + step
    order = np.argsort(rank[starts], kind="stable")
    same = np.diff(rank[starts][order]) == 0
    before, after = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    before[order[1:]], after[order[:-1]] = same, same
    return before, after


def _stretches(rows: DataFrame, span: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            text, start, strings, name, content = stretches(*text_bytes(batch["text"]), span)
            ids = batch[ROW].to_numpy()[text]
            columns = [ids, start.astype(np.int32), strings.astype(np.int32), name, content]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [ROW, "start", "strings", "name", "content"])

    return rows.mapInArrow(run, f"{ROW} long, start int, strings int, name long, content long")


def _partial(rows: DataFrame, copies: DataFrame, span: int, keep_first: bool) -> DataFrame:
    """Repeated byte ranges inside stretches that share a name but not their whole content."""
    wanted = F.struct("start", "strings", "name", "n")
    asked = saved(copies.groupBy(ROW).agg(F.collect_list(wanted).alias("asked")), "asked")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for row, text, asked in zip(batch[ROW].to_pylist(), batch["text"].to_pylist(), batch["asked"].to_pylist()):
                data = text.encode()
                found = [(a["name"], row, a["start"], a["n"], data[a["start"] : a["start"] + a["strings"] + span - 1]) for a in asked]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["name", ROW, "start", "n", "data"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in grouped(batches, "name"):
            held.append(group)
            size += group["data"].nbytes
            if size > SUFFIX_BYTES:
                yield ranges(pa.concat_tables(held))
                held, size = [], 0
        if held:
            yield ranges(pa.concat_tables(held))

    def ranges(table: pa.Table) -> pa.RecordBatch:
        texts = table["data"].to_pylist()
        sizes = np.array([len(t) for t in texts])
        at = np.cumsum(sizes) - sizes
        strings = sizes - span + 1
        owner = np.repeat(np.arange(len(texts)), strings)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        before, after = repeated_strings(np.frombuffer(b"".join(texts), np.uint8), at[owner] + within, span)
        hit = before if keep_first else (before | after) & (table["n"].to_numpy()[owner] == 1)
        spot = np.flatnonzero(hit)
        new = np.ones(len(spot), bool)
        new[1:] = (np.diff(spot) > 1) | (np.diff(owner[spot]) != 0)
        first, last = spot[new], spot[np.append(np.flatnonzero(new)[1:] - 1, len(spot) - 1)] if len(spot) else spot
        base = table["start"].to_numpy()[owner[first]] + within[first]
        columns = [table[ROW].to_numpy()[owner[first]], base.astype(np.int32), (base + last - first + span).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [ROW, "start", "stop"])

    pieces = join_texts(rows, asked).mapInArrow(cut, f"name long, {ROW} long, start int, n long, data binary")
    ordered = pieces.repartition("name").sortWithinPartitions("name", ROW, "start")
    return ordered.mapInArrow(match, f"{ROW} long, start int, stop int")


def _merged(ranges: DataFrame) -> DataFrame:
    """One row per text: removed bytes, spans, and the parts to keep as (at, bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for group in grouped(batches, ROW):
            starts, stops = group["start"].to_numpy(), np.maximum.accumulate(group["stop"].to_numpy())
            new = np.ones(len(starts), bool)
            new[1:] = starts[1:] > stops[:-1]
            begin, end = starts[new], stops[np.append(np.flatnonzero(new)[1:] - 1, len(stops) - 1)]
            edges = zip([0, *end.tolist()], [*begin.tolist(), (1 << 31) - 1])
            parts = [{"at": a, "n": b - a} for a, b in edges if b > a]
            rows.append((group[ROW][0].as_py(), int((end - begin).sum()), len(begin), parts))
            if len(rows) == 5000:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())]))]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [ROW, "n_removed", "n_spans", "parts"])

    ordered = ranges.repartition(ROW).sortWithinPartitions(ROW, "start")
    return ordered.mapInArrow(run, f"{ROW} long, n_removed long, n_spans long, parts array<struct<at:int,n:int>>")


def remove_repeats(docs: DataFrame, text: str = "text", span: int = SPAN, keep_first: bool = True) -> DataFrame:
    """Remove bytes covered by a string of ``span`` bytes that also starts elsewhere in the table.

    ``keep_first`` leaves the first copy, in row order, in place; otherwise all
    copies go.  Matches lie within one text, overlaps count, and strings are judged
    on the input.  Adds n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept_bytes`` (binary: a cut may fall inside a character) to the columns of
    ``docs``, whose own columns of these names are replaced.  A null text is empty.
    """
    # The rows' own columns travel inside one, so that none of their names can clash.
    whole = with_row(docs.select(F.struct("*").alias("doc")))
    text = F.coalesce(F.col("doc").getField(text), F.lit(""))
    rows = whole.select(ROW, text.alias("text"))
    every = saved(_stretches(rows, span), "stretches")
    names = saved(every.groupBy("name").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("name"), "names")
    shared = saved(every.join(names, "name"), "shared")
    place = F.struct(ROW, "start", "strings")
    contents = saved(shared.groupBy("name", "content").agg(F.min(place).alias("one"), F.count(F.lit(1)).alias("n")), "contents")
    other = F.col("one") != place if keep_first else F.lit(True)
    same = shared.join(contents.where("n > 1").select("name", "content", "one"), ["name", "content"])
    complete = same.where(other).select(ROW, "start", (F.col("start") + F.col("strings") + span - 1).alias("stop"))
    mixed = contents.groupBy("name").agg(F.count(F.lit(1)).alias("d")).where("d > 1").select("name")
    copies = contents.join(mixed, "name").select("name", "n", "one.*")
    spans = saved(_merged(complete.unionByName(_partial(rows, copies, span, keep_first))), "spans")
    found = join_texts(whole, spans, how="left")
    data = text.cast("binary")
    added = {
        "n_bytes": F.octet_length(data).cast("long"),
        "n_removed": F.coalesce("n_removed", F.lit(0)).cast("long"),
        "n_spans": F.coalesce("n_spans", F.lit(0)).cast("long"),
        "kept_bytes": F.when(F.col("parts").isNull(), data).otherwise(_joined(data)),
    }
    own = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in added]
    return found.select(*own, *[value.alias(name) for name, value in added.items()])


def _joined(data: Column) -> Column:
    part = lambda p: F.substring(data, p["at"] + 1, p["n"])
    return F.aggregate("parts", F.lit(b""), lambda kept, p: F.concat(kept, part(p)))
