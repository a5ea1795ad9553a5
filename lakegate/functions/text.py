"""Text cell expressions: outer-space trimming, missing-value tokens, mis-decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cell values the cleaning step turns into NULL.  Whole-cell, case-sensitive:
# lower-case 'sin dato' is deliberately not among them.
NULL_TOKENS: tuple[str, ...] = ("SIN DATO", "Sin dato", "NA", "N/A", "NULL", "")

# UTF-8 text decoded as Latin-1 turns every two-byte sequence 0xC3 0xXX
# (XX in 0x80..0xBF) into 'Ã' followed by the character U+00XX.  The repair maps
# that trailing character back to the one the two bytes encode, U+00C0 + (XX - 0x80).
MOJIBAKE_LEAD = "Ã"
_CONTINUATION = "".join(chr(c) for c in range(0x80, 0xC0))
_REPAIRED = "".join(chr(c) for c in range(0xC0, 0x100))
MOJIBAKE_PATTERN = "Ã[\u0080-¿]"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(c)


def nullify_token(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the whole cell equals one of ``tokens``, else the cell."""
    return F.when(~c.isin(*tokens), c)


def clean_text(c: Column) -> Column:
    """A cell as silver holds it: trimmed, missing-value tokens as NULL."""
    return nullify_token(strip_spaces(c))


def has_mojibake(c: Column) -> Column:
    """True when the text holds a Latin-1 mis-decoded UTF-8 sequence."""
    return c.rlike(MOJIBAKE_PATTERN)


def repair_mojibake(c: Column) -> Column:
    """Replace each 'Ã' + U+0080..U+00BF pair by the character its bytes encode.

    The text is split on 'Ã'; every piece after the first whose first character
    is a continuation character gets that character translated and loses the
    lead, every other piece gets its 'Ã' back.  Only cells that hold the pattern
    go through the split, everything else passes unchanged.
    """
    pieces = F.split(c, MOJIBAKE_LEAD, -1)
    tail = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1)))

    def fix(p: Column) -> Column:
        head = F.substring(p, 1, 1)
        return F.when(
            (F.length(p) > 0) & F.translate(head, _CONTINUATION, "").eqNullSafe(F.lit("")),
            F.concat(F.translate(head, _CONTINUATION, _REPAIRED), F.substring(p, 2, 1 << 30)),
        ).otherwise(F.concat(F.lit(MOJIBAKE_LEAD), p))

    repaired = F.concat(F.element_at(pieces, 1), F.array_join(F.transform(tail, fix), ""))
    return F.when(has_mojibake(c), repaired).otherwise(c)
