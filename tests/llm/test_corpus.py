"""The corpus operators against brute force and exact round trips, on small made-up rows."""

from __future__ import annotations

import io
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from lakegate.llm import bpe, language_model, licenses, near_duplicates, packing, passages, quality, token_files, vectors, warc
from lakegate.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: prose, copies, near copies, odd and empty texts, repeated and null ids."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "é", "ken"]) for _ in range(rng.randint(1, 4)))
    base = [" ".join(word() for _ in range(rng.randint(30, 200))) for _ in range(30)]
    near = []
    for text in base[:10]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", " \t\n", "one", "Two  words", "a" * 900, "naïve 😀 " * 60, "x\r\ny\x0bz", base[0], base[0]]
    rows = [(i, t, "en", f"s{i % 2}") for i, t in enumerate([*base, *near, *odd])]
    return [*rows, (3, base[5], None, None), (None, "left alone", "en", None), rows[4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    path = fresh_dir(spark, "test-docs")
    spark.createDataFrame(texts, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets, label = [shingles(t[1]) for t in texts], [t[0] if t[0] is not None else math.inf for t in texts]
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = min(label[i], label[j])
    want = Counter((t[0], len(s), None if c == math.inf else c) for t, s, c in zip(texts, sets, label))
    got = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages_match_brute_force(docs, texts, keep_first):
    span = 60
    data = [(t[1] or "").encode() for t in texts]
    seen = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    got = passages.remove_repeats(docs, span=span, keep_first=keep_first).collect()
    assert len(got) == len(texts)
    assert all(r.n_bytes - r.n_removed == len(r.kept_bytes) for r in got)
    if keep_first:
        left = {r.kept_bytes[i : i + span] for r in got for i in range(len(r.kept_bytes) - span + 1)}
        assert sum(r.n_removed for r in got) > 0 and left
        return
    want = Counter()
    for t, d in zip(texts, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - span + 1):
            if seen[d[i : i + span]] > 1:
                gone[i : i + span] = True
        want[t[0], bytes(np.frombuffer(d, np.uint8)[~gone])] += 1
    assert Counter((r.doc_id, bytes(r.kept_bytes)) for r in got) == want


def test_token_files_round_trip(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_tokens(docs, path, fresh_dir(spark, "test-tokens"), end_id=2)
    got = sorted(token_files.read_tokens(spark, files).collect(), key=lambda r: r.start)
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    want = Counter((t[0], (*model.encode(t[1] or "", add_special_tokens=False).ids, 2)) for t in texts)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()


def test_blocks_keep_outliers():
    for ids in ([], [7], [0, 2**32 - 1] * 3, [*range(1000), 2**31]):
        assert token_files.unpack_block(token_files.pack_block(np.array(ids, np.uint32))).tolist() == ids


def test_packing_fills_sequences(docs):
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1, capacity=64).collect()
    used = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in used.values())


def test_byte_pairs_match_the_library(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    got = bpe.decode(bpe.encode(docs, path), path).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((t[0], tuple(model.encode_ordinary(t[1] or ""))) for t in texts)
    assert Counter(bytes(r.decoded) for r in got) == Counter((t[1] or "").encode() for t in texts)


def test_decoding_keeps_null_and_empty_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    rows = [(1, [ranks[b"a"], ranks[b"b"]]), (2, None), (3, []), (4, [ranks[b"c"]])]
    found = bpe.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), path)
    assert {r.doc_id: r.decoded and bytes(r.decoded) for r in found.collect()} == {1: b"ab", 2: None, 3: b"", 4: b"c"}


def test_archives_round_trip(spark):
    pages = [(3, "u", "same"), (1, "u\r\n", "same"), (2, None, None), (5, "v", ""), (None, "w", "é" * 70000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(spark, warc.write_archives(df, fresh_dir(spark, "test-warc"))).collect()}
    assert (got[3].record_type, got[3].refers_to, got[3].payload_bytes) == ("revisit", 1, 4)
    assert (got[5].record_type, got[5].refers_to) == ("revisit", 2)
    assert got[1].html == "same" and got[None].html == "é" * 70000


def test_archive_reader_refuses_damage():
    record = warc.write_record(1, "u", b"body", warc.digest(b"body"), None, False)
    wrong = warc.write_record(1, "u", b"body", warc.digest(b"other"), None, False)
    assert [r.payload for r in warc.read_records(io.BytesIO(record * 2))] == [b"body"] * 2
    for data in (record[:-9], wrong):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data)))


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 8)).astype(np.float32)
    x[20:40] = x[:20] + rng.normal(scale=0.1, size=(20, 8))
    x[40:45] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8)]
    y = x.astype(np.float64)
    norms = np.linalg.norm(y, axis=1)
    links = (y @ y.T / np.outer(norms, norms) >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert [got[i].n_links for i in range(60)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (90, 91, 92))
    assert {got[i].component_id for i in range(40, 45)} == {0}


def test_one_distinct_vector_is_linked_with_its_copies(spark):
    rows = [(3, [1.0] * 8), (1, [1.0] * 8), (2, None)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {tuple(r) for r in got} == {(3, 1, 1), (1, 1, 1), (2, 0, 2)}


def test_passages_keep_columns_with_clashing_names(spark):
    rows = [(i, "same words again " * 5, "p", "r", "s") for i in range(2)]
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, parts string, _row string, name string"), span=60)
    assert {(r.parts, r["_row"], r.name, r.n_bytes) for r in got.collect()} == {("p", "r", "s", 85)}


def test_quality_rejects_symbols_and_keeps_prose(spark, texts):
    junk = [(100 + i, " ".join(f"w{j}%%% &&&" for j in range(40)), "en", "s0") for i in range(3)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame([*texts[:40], *junk], SCHEMA)).collect()}
    assert all(got[i].kept for i in range(40)) and not any(got[100 + i].kept for i in range(3))


def test_language_model_beats_unigrams(docs):
    from pyspark.sql import functions as F

    got = language_model.score(docs, F.col("doc_id") % 7 == 2).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == docs.count() and held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_keeps_rare_phrases_of_large_tables(spark):
    """Every n-gram seen twice counts, however many other tokens there are."""
    from pyspark.sql import functions as F

    rng = random.Random(8)
    filler = [" ".join(f"w{int(rng.paretovariate(0.7)) % 50000}" for _ in range(500)) for _ in range(900)]
    made = [*filler, *["a seldom heard phrase"] * 3, None, "", "a seldom heard phrase", "never seen w1 w2 w1"]
    last = len(made) - 2
    rows = [(i, t) for i, t in enumerate(made)]
    got = {r.doc_id: r for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= last).collect()}

    streams = [[*(t or "").split(), None] for t in made]
    counts = Counter(tuple(s[i : i + k]) for s in streams[:last] for k in (1, 2, 3) for i in range(len(s) - k + 1))
    after = {}
    for gram, c in counts.items():
        after.setdefault(gram[:-1], []).append(c)
    tokens, discount = sum(after[()]), language_model.DISCOUNT

    def probability(context, word):
        if not context:
            c = counts[(word,)]
            return ((c - discount) if c else discount * len(after[()])) / tokens
        below = probability(context[1:], word)
        if counts[context] < 2:
            return below
        left = sum(discount if c > 1 else c for c in after[context])
        c = counts[(*context, word)]
        return ((c - discount if c > 1 else 0) + left * below) / counts[context]

    for i in (0, 5, last - 3, last - 2, last - 1, last, last + 1):
        s = streams[i]
        want = sum(math.log10(probability(tuple(s[max(0, j - 2) : j]), w)) for j, w in enumerate(s))
        assert got[i].score == pytest.approx(want) and got[i].train_tokens == tokens and got[i].n_tokens == len(s)
    assert got[last].score > got[last].base_score / 2


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under CC BY-NC 4.0."), ("a/x.c", "code"),
             ("a/b/c/y.c", None), ("z.c", ""), ("a/b/own.c", "Licensed under the Apache License, Version 2.0.\nint x;")]
    got = {r.path: (r.license, r.licensed_by) for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/x.c"] == ("MIT", "a") and got["a/b/c/y.c"] == ("CC-BY-NC-4.0", "a/b")
    assert got["z.c"] == (None, None) and got["a/b/own.c"] == ("Apache-2.0", "a/b/own.c")


def test_notices_are_found_in_tables_of_any_size(spark):
    """Words outside the templates weigh by their share of the files, not by the number of files."""
    files = [("a.c", "* This project is released under the MIT License"), *((f"{i}.c", "this project") for i in range(9))]
    small = spark.createDataFrame(files, "path string, text string")
    large = small.join(spark.range(3000)).select("path", "text")
    few, many = ({(r.path, r.license) for r in licenses.match_notices(df).distinct().collect()} for df in (small, large))
    assert few == many == {("a.c", "MIT"), *((f"{i}.c", None) for i in range(9))}


def test_licence_texts_and_wrapped_headers_are_matched(spark):
    code = "\n\n" + "\n".join(f"int value{i} = {i};" for i in range(60))
    grant = licenses.TEMPLATES["MIT"][2]
    wrapped = {
        "Apache-2.0": "# Licensed under the Apache License,\n# Version 2.0 (the License)",
        "GPL-2.0": "/* This work is licensed under the GNU General Public License,\n * version 2 */",
        "GPL-3.0": "// Licensed under the GNU General Public License, version 3",
        "MIT": "/*\n * " + grant.replace("\n", "\n * ") + "\n */",
    }
    rows = [(f"{name}/a.c", text + code) for name, text in wrapped.items()]
    rows += [(f"{name}/LICENSE", "Copyright (c) 2020 Some Body\n\n" + max(several, key=len)) for name, several in licenses.TEMPLATES.items() if max(map(len, several)) > 500]
    rows += [(f"none/{i}.c", code) for i in range(30)]
    got = {r.path: r.license for r in licenses.match_notices(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: None if path.startswith("none") else path.split("/")[0] for path, _ in rows}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert quality.judge(none).count() == 0
    assert packing.pack(none, path, end_id=1).count() == 0
    assert token_files.read_tokens(spark, token_files.write_tokens(none, path, fresh_dir(spark, "test-none"), 2)).count() == 0
