"""Approximate and learned jobs against exact brute force and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakegate.plans import analytics, audits
from lakegate.plans import incidents as inc


def test_median_age_rank_within_one_percent(spark, sf01):
    got = {r.sexo: r for r in analytics.median_age_by_sex_approx(spark, sf01).collect()}
    ages = inc.age_rows(inc.silver(spark, sf01)).groupBy("sexo").agg(F.sort_array(F.collect_list("_edad")).alias("a")).collect()
    for r in ages:
        values = r.a
        n = len(values)
        assert got[r.sexo].rows == n
        m = got[r.sexo].median_age
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_distinct_cases_within_five_percent(spark, sf01):
    got = {r.month: r for r in analytics.distinct_cases_by_month_approx(spark, sf01).collect()}
    exact = (
        analytics._with_month(inc.silver(spark, sf01).where(F.col("id_caso").isNotNull()))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count_distinct("id_caso").alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.month].rows == r.n
        assert abs(got[r.month].distinct_cases - r.d) <= 0.05 * r.d


def test_lag_quantiles_are_present_values_near_their_rank(spark, sf01):
    got = {r.modalidad: r for r in analytics.reporting_lag_quantiles_approx(spark, sf01).collect()}
    lags = analytics._lags(inc.silver(spark, sf01).where(F.col("modalidad").isNotNull()))
    for r in lags.groupBy("modalidad").agg(F.sort_array(F.collect_list("_lag")).alias("a")).collect():
        values, n = r.a, len(r.a)
        for q, v in ((0.5, got[r.modalidad].p50_days), (0.9, got[r.modalidad].p90_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf01):
    got = {r.codigo_barrio: r.approx_cases for r in analytics.heavy_hitter_barrios_approx(spark, sf01).collect()}
    exact = {
        r.codigo_barrio: r["count"]
        for r in inc.silver(spark, sf01).where(F.col("codigo_barrio").isNotNull()).groupBy("codigo_barrio").count().collect()
    }
    n = sum(exact.values())
    for code, c in exact.items():
        if c >= 0.02 * n:
            assert code in got
        if c < 0.015 * n:
            assert code not in got
    for code, c in got.items():
        assert abs(c - exact[code]) <= 0.005 * n


def test_canonical_categories_merge_spellings(spark, sf001):
    rows = {r.canonical: r for r in audits.category_canonical_counts(spark, sf001).collect()}
    total = inc.silver(spark, sf001).where(F.col("modalidad").isNotNull()).count()
    assert sum(r.cases for r in rows.values()) <= total
    assert all(c == c.lower() and "  " not in c for c in rows)
    if "prestamo gota a gota" in rows:
        assert rows["prestamo gota a gota"].variants >= 1


def test_frequent_codes_error_bound(spark):
    # Made-up skewed column: one hot value, a few warm ones and a long tail.
    values = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(300)] + [f"tail{i}" for i in range(4000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "codigo_barrio string").repartition(7)
    got = {r.codigo_barrio: r.approx_cases for r in analytics.heavy_hitter_barrios_approx(spark, "", silver_df=df).collect()}
    exact = {"hot": 3000, **{f"warm{i}": 300 for i in range(5)}}
    assert got.keys() == exact.keys()
    assert all(abs(got[item] - count) <= len(values) / 50 for item, count in exact.items())


def test_gold_table_is_replaced(spark, sf001, scratch):
    from lakegate.plans import gold

    first = gold.gold_cases_by_modality(spark, sf001, scratch).count()
    assert gold.gold_cases_by_modality(spark, sf001, scratch).count() == first > 0
