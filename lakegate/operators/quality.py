"""Declarative data-quality rules evaluated as Spark aggregates.

A rule turns into three aggregate expressions (cells evaluated, cells
unexpected, cells unparseable) plus a pass/fail expression over them, so a whole
suite is a single ``df.agg(...)`` over one scan, and a suite per file is a single
``df.groupBy(file).agg(...)``.  The report is a DataFrame with one row per rule:

    rule_id BIGINT, kind STRING, column_name STRING, evaluated BIGINT,
    unexpected BIGINT, unparseable BIGINT, mostly DOUBLE, success BOOLEAN,
    detail STRING

Semantics:

* ``not_null``: every row is evaluated; NULL cells are unexpected.
* ``between``, ``in_set``, ``regex``: non-NULL cells are evaluated.  ``regex`` is a
  case-sensitive search; ``in_set`` needs exact equality; ``between`` reads the
  text as a number rounded toward zero and checks the inclusive range (an open
  bound is NULL).  Non-numeric text in a ``between`` rule is counted as
  unparseable: evaluated but not unexpected (``unparseable="ignore"``), or also
  unexpected (``unparseable="fail"``).
* A column rule passes when nothing was evaluated or
  ``(evaluated - unexpected) / evaluated >= mostly``.
* ``row_count`` passes when the row count lies within the bounds; ``columns``
  passes when every required name exists (and, when exact, no other).
* A rule whose column does not exist is reported as a failed row; the other rules
  still run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.numbers import is_numeric_body, numeric_body, truncated_value_from_body
from lakegate.operators.cleaning import quoted

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("evaluated", T.LongType()),
        T.StructField("unexpected", T.LongType()),
        T.StructField("unparseable", T.LongType()),
        T.StructField("mostly", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("detail", T.StringType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
COLUMN_KINDS = ("not_null", "between", "in_set", "regex")
TABLE_KINDS = ("row_count", "columns")


class DataQualityError(Exception):
    """A suite failed; ``report`` holds the rule rows and ``failed_ids`` the failing rules."""

    def __init__(self, suite: str, report: list, failed_ids: list[int]):
        super().__init__(f"suite {suite!r} failed rules {failed_ids}")
        self.suite = suite
        self.report = report
        self.failed_ids = failed_ids


@dataclass(frozen=True)
class Rule:
    """One rule.  ``kind`` is one of row_count, columns, not_null, between, in_set, regex."""

    rule_id: int
    kind: str
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    values: tuple[str, ...] = ()
    pattern: str | None = None
    mostly: float | None = None
    required: tuple[str, ...] = ()
    exact: bool = False
    unparseable: str = "ignore"
    note: str | None = None

    def __post_init__(self):
        if self.kind not in COLUMN_KINDS + TABLE_KINDS:
            raise ValueError(f"unknown rule kind {self.kind!r}")
        if self.kind in COLUMN_KINDS and not self.column:
            raise ValueError(f"rule {self.rule_id}: {self.kind} needs a column")
        if self.unparseable not in ("ignore", "fail"):
            raise ValueError("unparseable must be 'ignore' or 'fail'")

    @property
    def is_row_level(self) -> bool:
        return self.kind in COLUMN_KINDS

    @property
    def threshold(self) -> float:
        return 1.0 if self.mostly is None else float(self.mostly)

    # -- per-cell predicates -------------------------------------------------
    def out_of_range(self, body: Column) -> Column:
        """For ``between``: numeric text (given as its parsed body) outside the bounds once truncated."""
        v = truncated_value_from_body(body)
        outside = F.lit(False)
        if self.min_value is not None:
            outside = outside | (v < F.lit(float(self.min_value)))
        if self.max_value is not None:
            outside = outside | (v > F.lit(float(self.max_value)))
        return is_numeric_body(body) & outside

    def breaks(self, c: Column, body: Column | None = None) -> Column:
        """True when the cell is unexpected under this rule (never NULL).

        ``body`` is the cell's parsed numeric text (:func:`numeric_body`), passed
        when it was computed once for several rules.
        """
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "regex":
            hit = c.isNotNull() & ~c.rlike(self.pattern)
        elif self.kind == "in_set":
            hit = c.isNotNull() & ~c.isin(*self.values)
        else:
            body = numeric_body(c) if body is None else body
            hit = c.isNotNull() & self.out_of_range(body)
            if self.unparseable == "fail":
                hit = hit | (c.isNotNull() & ~is_numeric_body(body))
        return F.coalesce(hit, F.lit(False))

    # -- aggregate expressions -----------------------------------------------
    def _counts(self, columns: Sequence[str]) -> tuple[Column, Column, Column, Column, str | None]:
        zero = F.lit(0).cast("long")
        if self.kind == "row_count":
            n = F.count(F.lit(1))
            low = n < F.lit(self.min_value) if self.min_value is not None else F.lit(False)
            high = n > F.lit(self.max_value) if self.max_value is not None else F.lit(False)
            unexpected = F.when(low | high, 1).otherwise(0).cast("long")
            return n, unexpected, zero, unexpected == 0, None
        if self.kind == "columns":
            present = set(columns)
            missing = [c for c in self.required if c not in present]
            extra = [c for c in columns if c not in set(self.required)] if self.exact else []
            bad = len(missing) + len(extra)
            detail = "; ".join(
                s for s in (f"missing: {', '.join(missing)}" if missing else "",
                            f"unexpected: {', '.join(extra)}" if extra else "") if s
            ) or None
            return F.lit(len(self.required)).cast("long"), F.lit(bad).cast("long"), zero, F.lit(bad == 0), detail
        if self.column not in columns:
            return zero, zero, zero, F.lit(False), f"missing column: {self.column}"
        c = quoted(self.column)
        body = F.col(numeric_alias(self.column)) if self.kind == "between" else None
        evaluated = F.count(F.lit(1)) if self.kind == "not_null" else F.count(c)
        unexpected = F.count_if(self.breaks(c, body))
        unparseable = F.count_if(c.isNotNull() & ~is_numeric_body(body)) if self.kind == "between" else zero
        ratio = F.try_divide((evaluated - unexpected).cast("double"), evaluated.cast("double"))
        success = (evaluated == 0) | F.coalesce(ratio >= F.lit(self.threshold), F.lit(False))
        return evaluated, unexpected, unparseable, success, None

    def report_struct(self, columns: Sequence[str]) -> Column:
        evaluated, unexpected, unparseable, success, detail = self._counts(columns)
        return F.struct(
            F.lit(self.rule_id).cast("long").alias("rule_id"),
            F.lit(self.kind).alias("kind"),
            F.lit(self.column).cast("string").alias("column_name"),
            evaluated.cast("long").alias("evaluated"),
            unexpected.cast("long").alias("unexpected"),
            unparseable.cast("long").alias("unparseable"),
            F.lit(self.mostly if self.is_row_level else None).cast("double").alias("mostly"),
            success.alias("success"),
            F.lit(detail if detail else self.note).cast("string").alias("detail"),
        )


@dataclass(frozen=True)
class Suite:
    """A named, ordered collection of rules."""

    name: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def row_rules(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.is_row_level)


def _as_tuple(v) -> tuple[str, ...]:
    return tuple(v) if v is not None else ()


def suite_from_table(rules: DataFrame, suite: str, unparseable: str = "ignore") -> Suite:
    """Load a suite declared as rows of a rules table (a small configuration table)."""
    rows = rules.where(F.col("suite") == suite).orderBy("rule_id").collect()
    out = []
    for r in rows:
        d = r.asDict()
        out.append(
            Rule(
                rule_id=int(d["rule_id"]),
                kind=d["kind"],
                column=d.get("column_name"),
                min_value=d.get("min_value"),
                max_value=d.get("max_value"),
                values=_as_tuple(d.get("value_set")),
                pattern=d.get("pattern"),
                mostly=d.get("mostly"),
                required=_as_tuple(d.get("required_columns")),
                exact=bool(d.get("exact_match") or False),
                unparseable=unparseable,
                note=d.get("note"),
            )
        )
    if not out:
        raise ValueError(f"suite {suite!r} has no rules")
    return Suite(suite, tuple(out))


def numeric_alias(column: str) -> str:
    return f"__number_of_{column}"


def checked_columns(suite: Suite, columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` whose cells the suite's rules read."""
    return sorted({r.column for r in suite.row_rules} & set(columns))


def _prepared(df: DataFrame, suite: Suite, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """The columns the rules read, plus each range-checked column's numeric text parsed once."""
    present = set(cols)
    checked = checked_columns(suite, cols)
    parsed = sorted({r.column for r in suite.rules if r.kind == "between" and r.column in present})
    return df.select(
        *[quoted(k) for k in keys],
        *[quoted(c) for c in checked],
        *[numeric_body(quoted(c)).alias(numeric_alias(c)) for c in parsed],
    )


def validate(df: DataFrame, suite: Suite, columns: Sequence[str] | None = None) -> DataFrame:
    """One report row per rule, computed in a single aggregate over one scan of ``df``."""
    cols = list(columns) if columns is not None else df.columns
    structs = [rule.report_struct(cols) for rule in suite.rules]
    return _prepared(df, suite, cols).agg(F.array(*structs).alias("_r")).select(F.inline("_r"))


def validate_by(
    df: DataFrame,
    keys: Sequence[str],
    suite: Suite,
    columns: Sequence[str] | None = None,
    rows_alias: str | None = None,
) -> DataFrame:
    """The suite evaluated separately for every group of ``keys`` in one aggregate.

    ``rows_alias`` adds each group's row count under that name, from the same scan.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    structs = [rule.report_struct(cols) for rule in suite.rules]
    prepared = _prepared(df, suite, cols, keys)
    extra = [F.count(F.lit(1)).alias(rows_alias)] if rows_alias else []
    grouped = prepared.groupBy(*[quoted(k) for k in keys]).agg(F.array(*structs).alias("_r"), *extra)
    return grouped.select(*keys, *([rows_alias] if rows_alias else []), F.inline("_r"))


def verdict(report: DataFrame, suite_name: str) -> DataFrame:
    """Reduce a report to one row: suite, success, rules, failed_rules, failed_ids."""
    return report.agg(
        F.lit(suite_name).alias("suite"),
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).alias("rules"),
        F.count_if(~F.col("success")).alias("failed_rules"),
        F.array_sort(F.collect_list(F.when(~F.col("success"), F.col("rule_id")))).alias("failed_ids"),
    )


def verdict_by(report: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Per-group verdict of a grouped report: keys, passed, failed_ids (plus ``carry`` columns)."""
    return report.groupBy(*keys, *carry).agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("passed"),
        F.array_sort(F.collect_list(F.when(~F.col("success"), F.col("rule_id")))).alias("failed_ids"),
    )


def enforce(df: DataFrame, suite: Suite, columns: Sequence[str] | None = None) -> list:
    """Evaluate the suite and raise :class:`DataQualityError` if any rule fails.

    Only the report (one row per rule) reaches the driver.  Returns the report rows.
    """
    rows = validate(df, suite, columns).collect()
    failed = sorted(r["rule_id"] for r in rows if not r["success"])
    if failed:
        raise DataQualityError(suite.name, rows, failed)
    return rows


def failed_rule_ids(rules: Iterable[Rule], columns: Sequence[str]) -> Column:
    """ARRAY<BIGINT> of the row-level rules a row breaks, ascending; empty when none."""
    flags = [
        F.when(rule.breaks(quoted(rule.column)), F.lit(rule.rule_id).cast("long"))
        for rule in sorted(rules, key=lambda r: r.rule_id)
        if rule.is_row_level and rule.column in columns
    ]
    if not flags:
        return F.array().cast("array<bigint>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
