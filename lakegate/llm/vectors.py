"""Near-duplicate vectors by an epsilon grid order join.

Vectors are sorted by the grid cells of their leading principal dimensions, cells
being as wide as the join distance.  The order is cut into blocks; pairs of blocks
whose boxes lie farther apart than that distance are skipped, and the others are
halved until they are small or provably distant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import ROW, by_key, grouped, saved, with_row
from lakegate.llm.components import components

MIN_COSINE = 0.95
DIMENSIONS = 4
BLOCK, LEAF = 4096, 512
_BOX = [f"{side}{d}" for d in range(DIMENSIONS) for side in ("low", "high")]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _placed(rows: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """Add the leading coordinates of the unit vectors (c0, ...) and the place in grid order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["embedding"])
                at = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ axes
                cells, span, order = np.floor(at / width).astype(np.int64), 2 * math.ceil(1 / width) + 3, 0
                for d in range(axes.shape[1]):
                    order = order * span + cells[:, d] + span // 2
                order = order + (batch["node"].to_numpy() * 0.6180339887498949) % 1  # spreads the vectors of one full cell
                columns = [*batch.columns, pa.array(order), *(pa.array(c) for c in at.T)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "place", *(f"c{d}" for d in range(axes.shape[1]))])

    schema = "node long, n long, embedding array<float>, place double, " + ", ".join(f"c{d} double" for d in range(axes.shape[1]))
    return rows.mapInArrow(run, schema)


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the boxes around two sets of points."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(np.sqrt((gap**2).sum()))


def _join(at: np.ndarray, a: np.ndarray, b: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of small intervals of two sequences that may hold links."""
    if not len(a) or not len(b) or distance(at[a], at[b]) > reach:
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        yield a, b
    elif len(a) >= len(b):
        yield from _join(at, a[: len(a) // 2], b, reach)
        yield from _join(at, a[len(a) // 2 :], b, reach)
    else:
        yield from _join(at, a, b[: len(b) // 2], reach)
        yield from _join(at, a, b[len(b) // 2 :], reach)


def _linked(blocks: DataFrame, min_cosine: float, reach: float) -> DataFrame:
    """For each vector of each pair of blocks: links found there, and a vector it hangs together with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "pair"):
            group = group.combine_chunks().to_batches()[0]
            x, nodes, n = _matrix(group["embedding"]), group["node"].to_numpy(), group["n"].to_numpy()
            at = np.stack([group[f"c{d}"].to_numpy() for d in range(DIMENSIONS)], axis=1)
            norms, sides = np.linalg.norm(x, axis=1), group["side"].to_numpy()
            counts, parent = np.zeros(len(x), np.int64), list(range(len(x)))

            def root(i: int) -> int:
                while parent[i] != i:
                    parent[i] = parent[parent[i]]
                    i = parent[i]
                return i

            single = bool(sides.max() == 0)
            first, second = np.flatnonzero(sides == 0), np.flatnonzero(sides == (0 if single else 1))
            for a, b in _join(at, first, second, reach):
                near = x[a] @ x[b].T / np.outer(norms[a], norms[b]) >= min_cosine
                if single:
                    near &= a[:, None] != b[None, :]
                if not near.any():
                    continue
                counts[a] += near @ n[b]
                if not single:
                    counts[b] += near.T @ n[a]
                # Join each row's links to the row's first one; rows that link alike are joined once.
                for i, links in zip(a.tolist(), near):
                    if links.any():
                        for j in {root(int(j)) for j in b[links]}:
                            parent[j] = root(i)
            hit = np.flatnonzero(counts)
            if len(hit):
                heads = nodes[[root(i) for i in hit.tolist()]]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[hit]), pa.array(counts[hit]), pa.array(heads)], ["node", "links", "head"])

    return by_key(blocks, "pair").mapInArrow(run, "node long, links long, head long")


def near_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine``, computed in double precision.

    One row per vector: vec_id, n_links (other vectors linked directly) and
    component_id (the smallest id reachable, itself included).  Null and zero
    vectors, and those with null or non-finite components, are linked with nothing.
    Equal vectors are compared once and counted by their number.  All vectors have
    one length, of at least ``DIMENSIONS``.
    """
    rows = with_row(vectors.select(F.col(key).alias("id"), F.col(embedding).cast("array<float>").alias("embedding")))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usable = F.coalesce(usable, F.lit(False))
    alike = rows.where(usable).groupBy("embedding").agg(F.min(ROW).alias("node"), F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    alike = saved(alike, "vectors")
    total = alike.count()
    # A single vector, however often it is repeated, is linked with its copies only.
    known = _groups(alike, total, min_cosine) if total > 1 else alike.select("node", (F.col("n") - 1).alias("n_links"), F.col("least").alias("component_id"))
    result = rows.join(alike.select("embedding", "node").join(known, "node"), "embedding", "left")
    return result.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _groups(alike: DataFrame, total: int, min_cosine: float) -> DataFrame:
    """Links and component of each of at least two distinct vectors."""
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-6
    model = PCA(k=DIMENSIONS, inputCol="v", outputCol="p").fit(alike.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("v")))
    placed = saved(_placed(alike.select("node", "n", "embedding"), model.pc.toArray(), reach), "grid-order")
    parts = math.ceil(total / BLOCK)
    cuts = placed.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    block = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("place"))) if cuts else F.lit(0)
    placed = saved(placed.withColumn("block", block), "blocks")

    sides = [f(f"c{d}").alias(f"{n}{d}") for d in range(DIMENSIONS) for n, f in (("low", F.min), ("high", F.max))]
    boxes = saved(placed.groupBy("block").agg(*sides), "boxes")
    cells = lambda low, high: F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach)))
    left = boxes.withColumn("cell", cells(F.col("low0") - reach, F.col("high0") + reach))
    right = boxes.select(*[F.col(c).alias(f"r_{c}") for c in boxes.columns], cells(F.col("low0"), F.col("high0")).alias("cell"))
    gaps = [F.greatest(F.lit(0.0), F.col(f"low{d}") - F.col(f"r_high{d}"), F.col(f"r_low{d}") - F.col(f"high{d}")) for d in range(DIMENSIONS)]
    near = left.join(right, "cell").where((F.col("block") <= F.col("r_block")) & (sum(g * g for g in gaps) <= reach**2))
    near = near.select("block", "r_block", F.xxhash64("block", "r_block").alias("pair")).distinct()
    one = near.select("block", F.lit(0).alias("side"), "pair")
    two = near.where("block < r_block").select(F.col("r_block").alias("block"), F.lit(1).alias("side"), "pair")
    found = saved(_linked(placed.join(saved(one.unionByName(two), "block-pairs"), "block").drop("place", "block"), min_cosine, reach), "found")

    roots = components(found.select(F.col("node").alias("a"), F.col("head").alias("b")))
    grown = alike.select("node", "n", "least").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    grown = grown.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grown.groupBy("root").agg(F.min("least").alias("component_id"))
    return saved(grown.join(smallest, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"), "linked")
