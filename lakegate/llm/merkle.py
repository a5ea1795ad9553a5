"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves.  The leaves of a group (a language, say) ascend by key, and
every run of ``FANOUT`` neighbours becomes one node, level by level, until one is
left, the group's subroot.  The subroots, ordered by group, form a last tree whose
top is the root.  A node's digest is that of its run's digests, as text end to end.

A proof is the list of siblings that a leaf meets on its way up.  Every node first
knows only the siblings in its own run.  Repeated self-joins then hand each node
the proof of the ancestor that it has reached, which doubles the distance, so
trees of any size are done in a few joins.  The leaves, which are most nodes by
far, join last and only once.

Digests are 32 bytes of binary everywhere in this module.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.llm.common import saved

FANOUT = 8
_LEVEL_BITS = 7
_SIZE = 32


@dataclass
class Manifest:
    """Stored tables of one manifest.

    ``leaves``: row (the kept columns), digest, subroot, up, slot.  ``runs``: node, up,
    slot, parts (the digests it was made of, end to end), level.  ``up`` names the
    run above and ``slot`` the place in it; both are null at the root.
    ``root`` is null for an empty table, ``depth`` the number of levels.
    """

    leaves: DataFrame
    runs: DataFrame
    root: bytes | None
    depth: int


def digest(*values: str | Column) -> Column:
    """Digest of several columns: ``-`` for null, else byte length, colon, text; no two lists share a form."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return _sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def as_text(value: Column) -> Column:
    """A digest, or several end to end, in lower-case hexadecimal."""
    return F.lower(F.hex(value))


def _joined(digests: Column) -> Column:
    return _sha256(as_text(digests))


def _node(first: Column, position: Column, level: int) -> Column:
    """A number for the node at ``position`` of a level; groups own the numbers from their first leaf on."""
    return F.shiftleft(first + position, _LEVEL_BITS) + level


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows sorted by (group, key, digest) with first (the group's first row in the whole order), size and position.

    Each partition numbers its own rows; a table with one row per partition and
    group shifts the numbers, so a group may span any number of partitions.
    """
    order = ["group", "key", "digest"]
    local = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local = saved(local.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "merkle-order")
    blocks = local.groupBy("part", "group").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    # One row per partition and group; ordered by their rows, which is the order of the whole table.
    before = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = saved(blocks.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))), "merkle-blocks")
    groups = blocks.groupBy("group").agg(F.min("earlier").alias("first"), F.sum("n").alias("size"))
    same = F.col("b.group").eqNullSafe(F.col("g.group"))
    shifts = blocks.alias("b").join(groups.alias("g"), same).select(
        F.col("b.part").alias("_part"), F.col("b.group").alias("_group"), "first", "size", (F.col("earlier") - F.col("start") - F.col("first")).alias("shift")
    )
    here = (F.col("part") == F.col("_part")) & F.col("group").eqNullSafe(F.col("_group"))
    return local.join(shifts, here).select(*rows.columns, "first", "size", (F.col("at") + F.col("shift")).alias("position"))


def _levels(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """All runs above ``nodes`` (first, size, position, digest), the top of each group, and the highest level."""
    columns = ["first", "size", "position", "digest"]
    runs, tops = [], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("first", "digest"))
        if largest <= 1:
            break
        level += 1
        parts = F.aggregate(
            F.sort_array(F.collect_list(F.struct("position", "digest"))), F.lit(b""), lambda found, part: F.concat(found, part["digest"])
        )
        run = nodes.where("size > 1").groupBy("first", F.expr(f"position div {FANOUT}").alias("position"))
        run = run.agg(F.ceil(F.max("size") / FANOUT).alias("size"), parts.alias("parts"))
        nodes = saved(run.withColumns({"digest": _joined(F.col("parts")), "level": F.lit(level)}), "merkle-level")
        runs.append(nodes)
        nodes, largest = nodes.select(*columns), math.ceil(largest / FANOUT)
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    return runs, saved(top, "merkle-tops"), level


def build(rows: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang", keep: tuple[str, ...] = ("doc_id",)) -> Manifest:
    """The manifest of ``rows`` with the digest ``leaf`` for each row.

    A null group or key comes first.  Rows that repeat a key stay separate leaves,
    ordered by digest.  A group of one row is its own subroot, and a single
    group's subroot is the root.  Columns not named in ``keep`` are left behind,
    so their names cannot clash; an empty table has no root.
    """
    narrow = rows.select(F.struct(*keep).alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("digest"))
    leaves = saved(_numbered(saved(narrow, "merkle-leaves")), "merkle-leaves")
    runs, subroots, level = _levels(leaves.select("first", "size", "position", "digest"), 0)
    ranked = _numbered(subroots.select(F.lit(0).alias("group"), F.col("first").alias("key"), "digest"))
    ranked = saved(ranked, "merkle-subroots")
    above, top, depth = _levels(ranked.select("first", "size", "position", "digest"), level)
    root = top.first()

    def pointers(nodes: DataFrame, at: int | None = None) -> DataFrame:
        """Add up and slot; the tops of groups are placed in the tree of subroots by ``top_up`` and ``top_slot``."""
        here = F.col("level") if at is None else F.lit(at)
        up = F.shiftleft(F.col("first") + F.expr(f"position div {FANOUT}"), _LEVEL_BITS) + here + 1
        inner = F.col("size") > 1
        return nodes.withColumns(
            {"up": F.when(inner, up).otherwise(F.col("top_up")), "slot": F.when(inner, F.col("position") % FANOUT).otherwise(F.col("top_slot"))}
        )

    crowns = pointers(ranked.withColumns({"top_up": F.lit(None).cast("long"), "top_slot": F.lit(None).cast("long")}), level)
    crowns = saved(crowns.select(F.col("key").alias("first"), F.col("digest").alias("subroot"), F.col("up").alias("top_up"), F.col("slot").alias("top_slot")), "merkle-crowns")
    alone = crowns.limit(0).select("top_up", "top_slot")
    tables = [pointers(run.join(crowns, "first")) for run in runs]
    tables += [pointers(run.withColumns({c: F.lit(None).cast(t) for c, t in alone.dtypes})) for run in above]
    node = F.shiftleft(F.col("first") + F.col("position"), _LEVEL_BITS) + F.col("level")
    columns = [node.alias("node"), "up", "slot", "parts", "level"]
    every = rows.sparkSession.createDataFrame([], "node long, up long, slot long, parts binary, level int")
    for table in tables:
        every = every.unionByName(table.select(*columns))
    leaves = pointers(leaves.join(crowns, "first"), 0).select("row", "digest", "subroot", "up", "slot")
    return Manifest(leaves, saved(every, "merkle-runs"), bytes(root["digest"]) if root else None, depth)


def _siblings(parts: Column, slot: Column) -> Column:
    """The digests left and right of a place in a run."""
    place = (slot * _SIZE).cast("int")
    return F.struct(
        F.substring(parts, F.lit(1), place).alias("left"), F.substring(parts, place + _SIZE + 1, F.octet_length(parts)).alias("right")
    )


def proofs(manifest: Manifest) -> DataFrame:
    """Row, digest, subroot and ``path`` of every leaf: its siblings, left and right, from its own run to the root.

    Few nodes have so many descendants that their rows could crowd one task; those
    that lie far enough above are a small table, which adaptive execution broadcasts.
    """
    runs = manifest.runs
    above = runs.select(F.col("node").alias("up"), F.col("parts").alias("around"))
    path = F.when(F.col("up").isNull(), F.array()).otherwise(F.array(_siblings(F.col("around"), F.col("slot"))))
    reached = saved(runs.join(above, "up", "left").select("node", "up", "level", path.alias("path")), "merkle-paths")
    distance = 1
    while distance < manifest.depth:
        # Whatever lies ``distance`` above a run is higher than that itself.
        further = reached.where(F.col("level") > distance).select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        step = reached.join(further, "up", "left")
        path = F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more"))
        reached = saved(step.select("node", F.col("next").alias("up"), "level", path.alias("path")), "merkle-paths")
        distance *= 2
    ends = runs.select("node", "parts").join(reached.select("node", "path"), "node").withColumnRenamed("node", "up")
    whole = F.when(F.col("up").isNull(), F.array()).otherwise(F.concat(F.array(_siblings(F.col("parts"), F.col("slot"))), F.col("path")))
    return manifest.leaves.join(ends, "up", "left").select("row", "digest", "subroot", whole.alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, leaf, lambda found, step: _joined(F.concat(step["left"], found, step["right"])))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of a proof, in order."""
    return _joined(F.aggregate(path, F.lit(b""), lambda found, step: F.concat(found, step["left"], step["right"])))


def report(manifest: Manifest, received: str, key: str = "doc_id") -> DataFrame:
    """Check the digests of received rows, one of the kept columns, against the root; digests are text here.

    One row per leaf: key, leaf, subroot, root, proof_sha256 (of all siblings),
    folded_root (from the received digest) and verified, whether that is the root.
    """
    found = proofs(manifest).withColumn("folded", fold(F.col(f"row.{received}"), F.col("path")))
    root = F.lit(manifest.root).cast("binary")
    return found.select(
        f"row.{key}",
        as_text(F.col("digest")).alias("leaf"),
        as_text(F.col("subroot")).alias("subroot"),
        as_text(root).alias("root"),
        as_text(proof_digest(F.col("path"))).alias("proof_sha256"),
        as_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )
