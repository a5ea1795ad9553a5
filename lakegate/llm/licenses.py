"""Licences of files: notices matched to templates, then inherited down the directories."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import ROW, saved, text_slices, with_row
from lakegate.llm.words import words

_GNU = "licensed under the gnu {0}general public license, version {1}"
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the gnu {0}general public license as published by "
    "the free software foundation; either version {1} of the license, or (at your option) any later version"
)
# Short notices and standard headers by licence identifier.
NOTICES: dict[str, Sequence[str]] = {
    "Apache-2.0": ["licensed under the apache license, version 2.0"],
    "BSD-2-Clause": ["licensed under the bsd 2-clause license"],
    "BSD-3-Clause": ["licensed under the bsd 3-clause license"],
    "CC-BY-4.0": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"],
    "CC-BY-NC-4.0": ["licensed under cc by-nc 4.0", "licensed under a creative commons attribution-noncommercial 4.0 international license"],
    "CC-BY-SA-4.0": ["licensed under cc by-sa 4.0", "licensed under a creative commons attribution-sharealike 4.0 international license"],
    "GPL-2.0": [_GNU.format("", 2), "this work is " + _GNU.format("", 2), _GNU_HEADER.format("", 2)],
    "GPL-3.0": [_GNU.format("", 3), "this work is " + _GNU.format("", 3), _GNU_HEADER.format("", 3)],
    "LGPL-2.1": [_GNU.format("lesser ", 2.1), _GNU_HEADER.format("lesser ", 2.1)],
    "LGPL-3.0": [_GNU.format("lesser ", 3), _GNU_HEADER.format("lesser ", 3)],
    "MIT": ["released under the mit license", "licensed under the mit license"],
    "MPL-2.0": ["this source code form is subject to the terms of the mozilla public license, v. 2.0"],
}


def _texts() -> dict[str, Sequence[str]]:
    """The notices, whole licence texts, and of short ones also the terms without the common disclaimer."""
    found = {name: list(several) for name, several in NOTICES.items()}
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text, mine = file.read_text("utf-8"), found.setdefault(file.name.removesuffix(".txt"), [])
        mine.append(text)
        terms = re.search(r"(?s)(Permission|Redistribution) .*?(?=TH(IS|E) SOFTWARE)", text)
        if terms and len(text) < 2000:
            mine.append(terms[0])
    return found


TEMPLATES = _texts()
MIN_COSINE = 0.6
LINES = 4  # neighbouring lines that are also compared together
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)"
MARKS = ".,;:()[]{}<>\"'`“”‘’#*/\\|!?%@&$^~=+-_"  # punctuation and comment marks, which separate words
LINE = words(pa.array(["|"])).hashes[0]  # the word that stands for a line's end


def _plain(files: DataFrame) -> DataFrame:
    """Numbered texts in lower case without marks, and with a word of its own for every line's end."""
    text = F.translate(F.lower(F.coalesce("text", F.lit(""))), MARKS, " " * len(MARKS))
    return with_row(files.select("path", "text")).select(ROW, F.replace(text, F.lit("\n"), F.lit(" | ")).alias("text"))


def _frequencies(texts: DataFrame) -> DataFrame:
    """In how many texts each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = words(batch["text"])
            order = np.argsort(found.hashes, kind="stable")
            word, text = found.hashes[order], np.repeat(np.arange(batch.num_rows), np.diff(found.offsets))[order]
            first = np.append(True, word[1:] != word[:-1])[: len(word)]
            new = first.copy()
            new[1:] |= text[1:] != text[:-1]
            starts = np.flatnonzero(first)
            n = np.add.reduceat(new.astype(np.int64), starts) if len(starts) else starts
            yield pa.RecordBatch.from_arrays([pa.array(word[starts].view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and end of all lines, up to ``LINES`` neighbouring ones, paragraphs and whole texts."""
    breaks = hashes == LINE
    at, texts = np.flatnonzero(breaks), np.arange(len(offsets) - 1)
    starts, ends = np.sort(np.append(offsets[:-1], at + 1)), np.sort(np.append(offsets[1:], at))
    owner = np.repeat(texts, np.diff(np.append(0, np.cumsum(breaks))[offsets]) + 1)
    found = [(owner, starts, ends), (texts, offsets[:-1], offsets[1:])]
    for more in range(1, LINES):
        same = np.flatnonzero(owner[more:] == owner[:-more])
        found.append((owner[same], starts[same], ends[same + more]))
    # A line without words, such as a bare comment mark, ends a paragraph.
    full = ends > starts
    joined = full[1:] & full[:-1] & (owner[1:] == owner[:-1])
    first, last = full.copy(), full.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    found.append((owner[first], starts[first], ends[last]))
    return tuple(np.concatenate(c) for c in zip(*found))


def match_notices(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path``, and the licence and score of the notice in each text that is nearest to a template.

    Blocks of each text are sparse TF-IDF vectors compared by cosine.  A first pass
    finds blocks that are near enough if their other words weigh least; the weights
    of these words are then joined to them.  Texts without a notice, and null texts,
    have a null licence.
    """
    texts = _plain(files)
    frequencies, total = saved(_frequencies(texts), "word-frequencies"), files.count()
    names = [name for name, several in templates.items() for _ in several]
    table = str.maketrans(MARKS, " " * len(MARKS))
    known = words(pa.array([t.lower().translate(table) for several in templates.values() for t in several], pa.string()))
    vocabulary, places = np.unique(known.hashes, return_inverse=True)
    seen = {r.word: r.n for r in frequencies.where(F.col("word").isin(vocabulary.view(np.int64).tolist())).collect()}  # one row per template word
    idf = np.log((1 + total) / (1 + np.array([seen.get(w, 0) for w in vocabulary.view(np.int64).tolist()]))) + 1
    vectors = np.stack([np.bincount(places[a:b], minlength=len(idf)) * idf for a, b in zip(known.offsets[:-1], known.offsets[1:])])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    # What one word adds to the product with a template at most, and to the squared length at least; last, words outside the templates.
    most, least = np.append(vectors.max(axis=0) * idf, 0.0), np.append(idf**2, 1.0)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found, rows = words(batch["text"]), batch[ROW].to_pylist()
            at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
            at = np.where(vocabulary[at] == found.hashes, at, len(vocabulary))
            real = found.hashes != LINE
            product, square = (np.append(0, np.cumsum(x[at] * real)) for x in (most, least))
            strange = np.append(0, np.cumsum((at == len(idf)) & real))
            text, start, end = _blocks(found.hashes, found.offsets)
            reach = product[end] - product[start]
            close = np.flatnonzero((reach > 1e-6) & (reach >= (min_cosine - 1e-6) * np.sqrt(np.maximum(square[end] - square[start], 0))))
            kept = []
            for i, a, b in zip(text[close].tolist(), start[close].tolist(), end[close].tolist()):
                vector = np.bincount(at[a:b], minlength=len(idf) + 1)[:-1] * idf
                scores = vectors @ vector
                best, shared = int(scores.argmax()), float(vector @ vector)
                foreign = int(strange[b] - strange[a])
                if scores[best] < (min_cosine - 1e-9) * np.sqrt(shared + foreign):  # too far even if no other word repeats
                    continue
                others, n = np.unique(found.hashes[a:b][(at[a:b] == len(idf)) & real[a:b]], return_counts=True)
                if np.count_nonzero(vector) > 1 and scores[best] >= (min_cosine - 1e-9) * np.sqrt(shared + (n**2).sum()):
                    kept.append((rows[i], names[best], float(scores[best]), shared, [{"word": w, "n": c} for w, c in zip(others.view(np.int64).tolist(), n.tolist())]))
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))]
            columns = zip(*kept) if kept else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [ROW, "license", "product", "shared", "others"])

    blocks = texts.mapInArrow(near, f"{ROW} long, license string, product double, shared double, others array<struct<word:long,n:long>>")
    blocks = saved(blocks.withColumn("block", F.monotonically_increasing_id()), "near-blocks")
    weight = F.col("o.n") * (F.log((1 + F.lit(total)) / (1 + F.col("f.n"))) + 1)
    others = blocks.select("block", F.explode("others").alias("o")).join(frequencies.alias("f"), F.col("o.word") == F.col("f.word"))
    others = others.groupBy("block").agg(F.sum(weight * weight).alias("rest"))
    score = F.col("product") / F.sqrt(F.col("shared") + F.coalesce("rest", F.lit(0.0)))
    scored = blocks.join(others, "block", "left").withColumn("score", score).where(F.col("score") >= min_cosine - 1e-9)
    # Of equally near blocks the one that says more counts: licences with more clauses contain those with fewer.
    best = scored.groupBy(ROW).agg(F.max(F.struct((F.col("product") * F.col("score")).alias("said"), "license", "score")).alias("best"))
    return with_row(files.select("path", "text")).select(ROW, "path").join(best, ROW, "left").select("path", "best.license", "best.score")


def scan(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of every file: its own notice, or that of the nearest directory above with a licence file.

    Returns path, license, score and licensed_by (the file itself, the directory, or
    null).  Of several licence files in one directory the best match counts, then the
    first by licence name.  A null path has no directory.
    """
    own = saved(match_notices(files, templates, min_cosine), "notices").withColumns(
        {"dir": F.regexp_extract("path", r"^(.*)/[^/]*$", 1), "name": F.regexp_extract("path", r"([^/]*)$", 1)}
    )
    given = own.where(F.col("license").isNotNull() & F.col("name").rlike(LICENCE_FILE))
    given = given.groupBy("dir").agg(F.min(F.struct((-F.col("score")).alias("s"), "license")).alias("best"))
    above = own.where("license is null and path is not null").select("dir").distinct()
    parts = F.split("dir", "/")
    ancestors = above.select("dir", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("up"))
    nearest = ancestors.join(given.withColumnRenamed("dir", "up"), "up").groupBy("dir").agg(F.max(F.struct(F.length("up").alias("depth"), "up", "best")).alias("near"))
    return own.join(nearest, "dir", "left").select(
        "path",
        F.coalesce("license", "near.best.license").alias("license"),
        "score",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("near.up")).alias("licensed_by"),
    )
