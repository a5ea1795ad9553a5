"""Token alignment against the tokenizers' own results on whole texts, aligned token by token."""

from __future__ import annotations

import base64
import os
from collections import Counter
from hashlib import sha256

import pytest

from lakegate.llm import alignment

ODD = [
    None, "", " ", "  two  spaces ", "a\n b\t\tc　d \xa0e", "<s> and <|endoftext|> and <0x0A>", "a ▁ b", "naïve 😀 日本語のテキスト ", "中" * 5000,
    "=" * 3000 + " " * 700 + "x", "\x00\x1c \x85",
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text: str | None, files: tuple[str, str]) -> list[tuple[list[int], list[int]]]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return []
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    with open(files[0].replace(".json", ".tiktoken"), "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    left = [(i, ranks[i]) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
    if not b"".join(t for _, t in left) == f" {text}".encode() == b"".join(t for _, t in right):
        return []
    found, x, y, ahead = [], [], [], 0
    left, right = left[::-1], right[::-1]
    while left or right:
        if ahead <= 0:
            i, token = left.pop()
            x.append(i)
            ahead += len(token)
        else:
            i, token = right.pop()
            y.append(i)
            ahead -= len(token)
        if not ahead:
            found.append((x, y))
            x, y = [], []
    return found


def test_alignment_matches_whole_texts(spark, files):
    made = [*ODD, *[f"the cat {i} sat-on übermats{i % 3}; naïvely" for i in range(40)], *["copied text"] * 30]
    rows = [(i, text, 7) for i, text in enumerate(made)]
    every = {text: plain_groups(text, files) for text in set(made)}
    counts = Counter(pair for text in made for pair in {(a, b) for x, y in every[text] for a in x for b in y})
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    got = {r.doc_id: r for r in alignment.align(spark.createDataFrame(rows, "doc_id long, text string, copies int"), *files).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        some, r = every[text], got[i]
        links = Counter()
        for x, y in some:
            right = Counter(y)
            for a, n in Counter(x).items():
                for b, m in right.items():
                    links[a, b] += n * m
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in some), sum(len(y) for _, y in some), len(some), links.total())
        assert r.n_best == sum(n for pair, n in links.items() if counts[pair] == most[pair[0]])
        assert r.count_sum == sum(n * counts[pair] for pair, n in links.items())
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in some)
        assert r.groups_sha256 == (sha256(written.encode()).hexdigest() if some else "")


def test_no_rows(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
