"""Quality rules: text statistics and robust multivariate outliers, in built-in functions only.

Each text gets a vector of transformed statistics.  For every language and
source a minimum-covariance-determinant estimate gives the centre and spread of
the inner half of the texts, and texts far from it by Mahalanobis distance are
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import saved

GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    A null text has no words.  Words are runs of other characters than U+0020 and
    U+0009 to U+000D.  A line counts as repeated if it holds a word and equals an
    earlier line; a word counts as repeated if it lies in a run of eight words
    that the text has twice or more.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, GAP), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.withColumns({"_w": words, "_lines": lines, "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long")})
    runs = F.transform(
        F.sequence(F.lit(0), F.size("_w") - WINDOW), lambda i: F.xxhash64(*[F.get("_w", i + j) for j in range(WINDOW)])
    )
    step = step.withColumns(
        {
            "n_words": F.size("_w").cast("long"),
            "word_chars": F.length(F.array_join("_w", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_runs": F.when(F.size("_w") > WINDOW, runs),
        }
    ).drop("_w", "_lines")
    step = step.withColumn("_repeats", F.size(F.array_distinct("_runs")) < F.size("_runs"))
    ordered = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.withColumn("_ordered", F.when(F.col("_repeats"), ordered)).drop("_runs", "_repeats")
    twice = F.filter(
        "_ordered",
        lambda s, j: (s["h"] == F.get("_ordered", j - 1)["h"]) | (s["h"] == F.get("_ordered", j + 1)["h"]),
    )
    step = step.withColumn("_at", F.sort_array(F.transform(twice, lambda s: s["i"]))).drop("_ordered")
    covered = F.transform("_at", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", j + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0), lambda a, x: a + x)
    return step.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_at")


# The transformed statistics: name, value, and the least standard deviation that a group is taken to have.
# Shares go through log(1 + 20 x), so that a few odd words weigh little and many weigh much.  The mean word
# length leans on 100 words of five characters, so that short texts do not stand out by chance.
FEATURES: dict[str, tuple[str, float]] = {
    "f0": ("ln((word_chars + 500) / (n_words + 100))", 0.08),
    "f1": ("log1p(20 * n_symbols / greatest(n_words, 1))", 0.25),
    "f2": ("log1p(20 * n_dup_lines / greatest(n_words, 1))", 0.25),
    "f3": ("log1p(20 * n_repeat_words / greatest(n_words, 1))", 0.4),
}
MEDIAN_CHI2 = 3.357  # of four degrees of freedom
CUTOFF_CHI2 = 28.47  # its quantile 0.99999
MIN_GROUP = 50
STEPS = 3
_NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def _group(lang: str, source: str, min_group: int, rows: DataFrame) -> DataFrame:
    """Add ``_group``: language and source, or only the language, or all, whichever has ``min_group`` texts."""
    key = F.to_json(F.struct(F.col(lang).alias("a"), F.col(source).alias("b")))
    wide = F.to_json(F.struct(F.col(lang).alias("a")))
    rows = rows.withColumns({"_key": key, "_wide": wide})
    sizes = rows.groupBy("_key", "_wide").agg(F.count(F.lit(1)).alias("_n"))
    wider = sizes.groupBy("_wide").agg(F.sum("_n").alias("_m"))
    chosen = F.when(F.col("_n") >= min_group, F.concat(F.lit("1"), "_key")).when(F.col("_m") >= min_group, F.concat(F.lit("2"), "_wide"))
    groups = sizes.join(wider, "_wide").select("_key", F.coalesce(chosen, F.lit("3")).alias("_group"))
    return rows.join(groups, "_key").drop("_key", "_wide")


def _triangle(moments: DataFrame, scale: Column) -> DataFrame:
    """Add the Cholesky factor (l00, l10, l11, ...) of each group's covariance with its least deviations."""
    for i, j in _PAIRS:
        entry = F.col(f"c{i}{j}") * scale + (FEATURES[_NAMES[i]][1] ** 2 if i == j else 0.0)
        for k in range(j):
            entry = entry - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(entry, F.lit(1e-9))) if i == j else entry / F.col(f"l{j}{j}"))
    return moments


def _distances(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Add ``_d``, the squared Mahalanobis distance of each row from its group's estimate."""
    near = rows.join(fit, "_group")
    total = F.lit(0.0)
    for i, name in enumerate(_NAMES):
        entry = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            entry = entry - F.col(f"l{i}{k}") * F.col(f"y{k}")
        near = near.withColumn(f"y{i}", entry / F.col(f"l{i}{i}"))
        total = total + F.col(f"y{i}") * F.col(f"y{i}")
    return near.select(*rows.columns, total.alias("_d"))


def _moments(rows: DataFrame) -> DataFrame:
    """Means and covariances of each group."""
    means = [F.avg(name).alias(f"m{i}") for i, name in enumerate(_NAMES)]
    return rows.groupBy("_group").agg(*means, *[F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"c{i}{j}") for i, j in _PAIRS])


def _median(column: str) -> Column:
    return F.percentile_approx(column, 0.5, 1000)


def robust_fit(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``_group`` over the feature columns.

    Starts from medians and absolute deviations.  Each concentration step keeps
    the half of the texts nearest to the present estimate and takes their mean and
    covariance, which never raises the determinant.  The last covariance is scaled
    so that the median distance is that of normal data.
    """
    medians = rows.groupBy("_group").agg(*[_median(n).alias(f"m{i}") for i, n in enumerate(_NAMES)])
    apart = rows.join(medians, "_group")
    spreads = apart.groupBy("_group").agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(len(_NAMES))],
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"m{i}")), 0.5, 1000).alias(f"s{i}") for i, n in enumerate(_NAMES)],
    )
    start = spreads.withColumns({f"c{i}{j}": (F.col(f"s{i}") * 1.4826) ** 2 if i == j else F.lit(0.0) for i, j in _PAIRS})
    fit = saved(_triangle(start, F.lit(1.0)), "robust-fit")
    for _ in range(steps):
        near = _distances(rows, fit)
        halves = near.groupBy("_group").agg(_median("_d").alias("_half"))
        inner = near.join(halves, "_group").where("_d <= _half")
        fit = saved(_triangle(_moments(inner), F.lit(1.0)), "robust-fit")
    middle = _distances(rows, fit).groupBy("_group").agg(_median("_d").alias("_half"))
    stretch = F.greatest(F.col("_half") / MEDIAN_CHI2, F.lit(1.0))
    return saved(_triangle(fit.drop(*[f"l{i}{j}" for i, j in _PAIRS]).join(middle, "_group"), stretch), "robust-fit")


def judge(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    keep: tuple[str, ...] = ("doc_id",),
    min_group: int = MIN_GROUP,
    cutoff: float = CUTOFF_CHI2,
) -> DataFrame:
    """Statistics, base rules and robust verdict of every row.

    Returns ``keep``, the statistics, ``base_failed`` (under 20 words, or over 30
    percent of the words in repeated runs), ``distance`` (squared Mahalanobis
    distance, null for rows that fail the base rules) and ``kept``.  Null
    languages and sources form groups of their own; groups under ``min_group``
    texts are judged with their language, or with all texts.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    inner = docs.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)], F.col(lang).alias("_lang"), F.col(source).alias("_source"), F.col(text).alias("_text"))
    stats = saved(text_statistics(inner, "_text").drop("_text"), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    rows = stats.where(~F.col("base_failed")).withColumns({n: F.expr(value) for n, (value, _) in FEATURES.items()})
    rows = _group("_lang", "_source", min_group, rows)
    judged = _distances(rows, robust_fit(rows)).withColumnRenamed("_d", "distance")
    names = [*[F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)], *counts, "base_failed"]
    return judged.select(*names, "distance", (F.col("distance") <= cutoff).alias("kept")).unionByName(
        stats.where("base_failed").select(*names, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    )
