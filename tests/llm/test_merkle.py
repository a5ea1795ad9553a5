"""The manifest against a plain tree of hashes."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lakegate.llm import merkle

SCHEMA = "doc_id long, lang string, text string, up string"


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and each leaf's siblings on the left and right, level by level."""
    paths, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), merkle.FANOUT):
            run = nodes[start : start + merkle.FANOUT]
            for j, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
            above.append((joined(*[d for d, _ in run]), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], paths


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 1, "de": 3, "en": 600, "és": 8}, {f"l{i:02}": 1 + i % 3 for i in range(20)}])
def test_roots_and_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i, lang, None if i % 7 == 0 else f"Tëxt {i}", "clash") for lang, n in sizes.items() for i in range(n)]
    want, tops, paths = {}, [], {}
    for lang in sizes:
        members = [r for r in rows if r[1] == lang]
        top, below = tree([leaf(*r[:3]) for r in members])
        tops.append(top)
        paths[lang] = below
    root, above = tree(tops)
    for (lang, below), top, rest in zip(paths.items(), tops, above):
        for i, path in enumerate(below):
            want[lang, i] = (top, root, joined(*[a + b for a, b in path + rest]), i % 2 == 0)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    received = F.when(F.col("doc_id") % 2 == 0, F.col("text")).otherwise(F.lit("altered"))
    manifest = merkle.build(df.withColumn("got", merkle.digest("doc_id", "lang", received)), merkle.digest("doc_id", "lang", "text"), keep=("doc_id", "lang", "got"))
    found = merkle.report(manifest, "got").collect()
    langs = merkle.proofs(manifest).select("row.doc_id", "row.lang", merkle.as_text(F.col("subroot")).alias("subroot")).collect()
    named = {(r.doc_id, r.subroot): r.lang for r in langs}
    assert {(named[r.doc_id, r.subroot], r.doc_id): (r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == want


def test_repeated_rows_are_leaves_of_their_own(spark):
    df = spark.createDataFrame([(1, "en", "a", None), (1, "en", "a", None), (1, "en", "b", None)], SCHEMA)
    found = merkle.report(merkle.build(df.withColumn("got", merkle.digest("text")), merkle.digest("text"), keep=("doc_id", "got")), "got").collect()
    assert len(found) == 3 and all(r.verified for r in found)
    assert found[0].root == joined(*sorted([leaf("a"), leaf("a"), leaf("b")]))


def test_empty_table_has_no_root(spark):
    manifest = merkle.build(spark.createDataFrame([], SCHEMA), merkle.digest("text"))
    assert manifest.root is None and merkle.proofs(manifest).count() == 0
