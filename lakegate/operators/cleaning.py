"""Cleaning operators: bronze text to silver text.

Each operator is a ``DataFrame -> DataFrame`` function, so they compose with
``df.transform``.  ``clean`` applies them in the lake's order: whole-row
deduplication on the raw text, outer-space trimming, missing-value tokens to
NULL, all-NULL rows dropped, column names normalised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.text import NULL_TOKENS, nullify_token, strip_spaces
from lakegate.operators import partners


class ColumnNameCollision(ValueError):
    """Raised when normalising names would give two columns the same name."""


def quoted(name: str) -> Column:
    """A column reference that survives dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def string_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    names = list(columns) if columns is not None else df.columns
    types = dict(df.dtypes)
    return [c for c in names if types.get(c) == "string"]


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of identical rows; NULL equals NULL.

    Rows are dealt out before they are compared.  Most rows have no copy, so comparing
    them inside each scan task first would fill its memory with whole rows, spill
    them to disk and still move nearly all of them.
    """
    keys = list(columns) if columns else df.columns
    return df.repartition(*[quoted(c) for c in keys]).dropDuplicates(keys)


def dedup_stored_rows(df: DataFrame) -> DataFrame:
    """``dedup_rows`` for a stored table: only rows that may have a copy are moved, for two more readings."""
    copied, alone = partners.split_shared(df, F.xxhash64(*[quoted(c) for c in df.columns]))
    return alone.unionByName(dedup_rows(copied))


def fingerprint(columns: Sequence[str]) -> Column:
    """A digest of 128 bits of the row's values, different for NULL and empty text.

    Stands for the whole row in joins and deduplication, which then move and keep
    one short key instead of every column.
    """
    cells = [cell for c in columns for cell in (quoted(c), quoted(c).isNull())]
    return F.struct(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit(1), *cells).alias("b"))


def trim_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip outer U+0020 spaces from text columns; tabs and inner spaces stay."""
    targets = set(string_columns(df, columns))
    return df.select(*[strip_spaces(quoted(c)).alias(c) if c in targets else quoted(c) for c in df.columns])


def nullify_tokens(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Sequence[str] | None = None
) -> DataFrame:
    """Turn whole cells equal to a missing-value token into NULL (case-sensitive)."""
    targets = set(string_columns(df, columns))
    toks = tuple(tokens)
    return df.select(*[nullify_token(quoted(c), toks).alias(c) if c in targets else quoted(c) for c in df.columns])


def clean_cells(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim and null tokens in one projection (the per-cell part of the cleaning)."""
    targets = set(string_columns(df, columns))
    toks = tuple(tokens)
    return df.select(
        *[nullify_token(strip_spaces(quoted(c)), toks).alias(c) if c in targets else quoted(c) for c in df.columns]
    )


def all_null(columns: Sequence[str]) -> Column:
    """True when every named cell is NULL (any column types)."""
    cond = quoted(columns[0]).isNull()
    for c in columns[1:]:
        cond = cond & quoted(c).isNull()
    return cond


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop a row only when every cell (of ``columns``) is NULL."""
    return df.where(~all_null(list(columns) if columns else df.columns))


def normalized_name(name: str) -> str:
    """Lower-case a name and turn each U+0020 space into '_'; nothing else changes."""
    return name.lower().replace(" ", "_")


def name_collisions(names: Sequence[str]) -> dict[str, list[str]]:
    """Normalised names shared by more than one original name."""
    seen: dict[str, list[str]] = {}
    for n in names:
        seen.setdefault(normalized_name(n), []).append(n)
    return {k: v for k, v in seen.items() if len(v) > 1}


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; refuse colliding names."""
    clashes = name_collisions(df.columns)
    if clashes:
        detail = "; ".join(f"{k} <- {', '.join(v)}" for k, v in sorted(clashes.items()))
        raise ColumnNameCollision(f"normalised column names collide: {detail}")
    return df.select(*[quoted(c).alias(normalized_name(c)) for c in df.columns])


def clean(
    df: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    dedup: str = "before",
    columns: Sequence[str] | None = None,
    distinct: Callable[[DataFrame], DataFrame] = dedup_rows,
) -> DataFrame:
    """Bronze to silver: dedup, trim, null tokens, drop empty rows, normalise names.

    ``dedup="before"`` removes identical raw rows first, so copies that differ
    only in padding or token spelling stay separate; ``dedup="after"`` removes
    duplicates of the cleaned rows, which makes the job idempotent.  Either way
    the plan has one shuffle.  ``columns`` restricts the job to those columns.
    ``distinct`` removes the duplicates: for large stored tables ``dedup_stored_rows``.
    """
    if dedup not in ("before", "after"):
        raise ValueError("dedup must be 'before' or 'after'")
    base = df.select(*[quoted(c) for c in columns]) if columns else df
    if dedup == "before":
        base = distinct(base)
    out = drop_empty_rows(clean_cells(base, tokens))
    if dedup == "after":
        out = distinct(out)
    return normalize_names(out)


def clean_for_reading(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """The rows of ``clean``, for readers that need only some of the columns.

    Copies are told by their digest instead of all cells, so columns that nobody
    reads are left out before the rows are dealt out.
    """
    names, digest, key = df.columns, fingerprint(df.columns), ["_a", "_b"]
    rows = df.select(*[quoted(c) for c in names], digest.getField("a").alias("_a"), digest.getField("b").alias("_b"))
    distinct = drop_empty_rows(clean_cells(rows, tokens, names), names).repartition(*key).dropDuplicates(key)
    return normalize_names(distinct.drop(*key))


def clean_rows(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """Per-row cleaning without deduplication or row removal; ``keep`` columns pass as they are."""
    cells = [c for c in df.columns if c not in keep]
    targets = set(string_columns(df, cells))
    toks = tuple(tokens)
    return df.select(
        *[nullify_token(strip_spaces(quoted(c)), toks).alias(c) if c in targets else quoted(c) for c in df.columns]
    )


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
