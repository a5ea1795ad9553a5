"""Token ids of whole texts from public tokenizer files, with a bounded memory of words.

Byte-level tokenizers never join bytes across the border before a space that a
printing character follows.  Texts are cut there, each distinct piece is encoded
once, and the ids of a text are the ids of its pieces end to end.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable

_BORDER = re.compile(r" (?=\S)")
_SPACES = re.compile(r" (?:\s|\Z)")
_SINGLE = re.compile(r"(?<=[^ ]) (?=\S)")
PIECE_CHARS = 48
REMEMBERED = 600_000


class PieceEncoder:
    """Encode texts piece by piece; ids come back as little-endian unsigned 32-bit bytes.

    ``encode`` maps a list of strings to their ids in that form.  Short pieces are
    kept until there are ``remembered``; later ones are encoded each time.
    ``border`` finds the spaces at which a text with neighbouring spaces is cut.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED, border: re.Pattern = _BORDER):
        self.encode, self.remembered, self.border, self.known = encode, remembered, border, {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        known, pieces, starts, ends = self.known, [], [], []
        for text in texts:
            starts.append(len(pieces))
            pieces += (self.border.split if _SPACES.search(text) else _split)(text)
            ends.append(len(pieces))
        found = list(map(known.get, pieces))
        for i, ids in zip(starts, self.encode([pieces[i] for i in starts])):
            found[i] = ids  # a text's first piece has no space before it
        gaps = [i for i, ids in enumerate(found) if ids is None]
        missing, fresh = list({pieces[i] for i in gaps}), {}
        for start in range(0, len(missing), 20_000):
            some = missing[start : start + 20_000]
            fresh.update(zip(some, self.encode([f" {piece}" for piece in some])))
        for i in gaps:
            found[i] = fresh[pieces[i]]
        if len(known) < self.remembered:
            known.update((piece, ids) for piece, ids in fresh.items() if len(piece) <= PIECE_CHARS)
        return [b"".join(found[a:b]) for a, b in zip(starts, ends)]


def _split(text: str) -> list[str]:
    return text.split(" ")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> PieceEncoder:
    """An encoder for a byte-level tokenizer file, shared by the tasks of one worker process.

    Special tokens spelled out in a text are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    return PieceEncoder(encode)


@functools.lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceEncoder:
    """An encoder for a piece tokenizer file; texts must start with the space that it would add.

    Its pieces hold spaces only at their start, so no piece reaches over the border
    before a single space; neighbouring spaces may form one piece and stay together.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in model.encode([text[1:] for text in texts], num_threads=1)]

    return PieceEncoder(encode, REMEMBERED // 4, _SINGLE)
