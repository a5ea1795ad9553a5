"""Cleaning operators on a small hand-made bronze table (invented rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakegate.operators import cleaning, partners
from lakegate.plans import gold

# A tiny bronze delivery, made up for the test: copies, padded copies, tokens,
# junk ages and an all-token row.
GOLDEN = [
    ("1", "Hombre", "30", "Llamada"),
    ("1", "Hombre", "30", "Llamada"),
    ("1", " Hombre ", "30", "Llamada"),
    ("2", "Mujer", "25.5", "Carta"),
    ("3", "Mujer", "0.5", "Carta"),
    ("4", "Sin dato", "40", "SIN DATO"),
    ("5", "sin dato", "50", "Llamada"),
    ("6", "Hombre", "-1", "N/A"),
    ("7", "Hombre", "abc", "Redes"),
    ("8", "Hombre", "60", None),
    (None, None, None, None),
    ("NA", "NULL", " N/A ", "SIN DATO"),
]
HEADER = "`ID Caso` string, SEXO string, Edad string, Modalidad string"


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, HEADER)


def test_clean_golden(golden):
    silver = cleaning.clean(golden)
    assert silver.columns == ["id_caso", "sexo", "edad", "modalidad"]
    rows = silver.collect()
    assert len(rows) == 9
    assert sum(1 for r in rows if r.id_caso == "1") == 2


def test_gold_on_golden(golden):
    silver = cleaning.clean(golden)
    cases = [tuple(r) for r in gold.cases_by_modality(silver).collect()]
    assert cases == [("Llamada", 3), ("Carta", 2), ("Redes", 1)]
    means = {r.sexo: r.edad_promedio for r in gold.mean_age_by_sex(silver).collect()}
    assert means == {"Hombre": 40.0, "Mujer": 25.5, "sin dato": 50.0}


def test_dedup_after_collapses_padded_copies(golden):
    after = cleaning.clean(golden, dedup="after")
    assert after.count() == 8
    assert cleaning.clean(after, dedup="after").count() == 8


def test_each_step_is_idempotent(golden):
    for step in (cleaning.dedup_rows, cleaning.trim_strings, cleaning.nullify_tokens, cleaning.drop_empty_rows):
        once = step(golden)
        assert sorted(map(tuple, step(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_dedup_treats_null_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "b")], "x string, y string")
    assert cleaning.dedup_rows(df).count() == 2


def test_drop_empty_rows_only_all_null(spark):
    df = spark.createDataFrame([(None, None), ("a", None), (None, "b")], "x string, y string")
    assert cleaning.drop_empty_rows(df).count() == 2


def test_normalize_names_rules():
    assert cleaning.normalized_name("Código Barrio") == "código_barrio"
    assert cleaning.normalized_name("Fecha.Hecho") == "fecha.hecho"
    assert cleaning.normalized_name(" ID  Caso") == "_id__caso"


def test_normalize_names_refuses_collisions(spark):
    df = spark.createDataFrame([("1", "2")], "`A B` string, `a_b` string")
    with pytest.raises(cleaning.ColumnNameCollision):
        cleaning.normalize_names(df)


def test_dotted_names_survive(spark):
    df = spark.createDataFrame([(" x ",)], "`Fecha.Hecho` string")
    out = cleaning.clean(df)
    assert out.columns == ["fecha.hecho"]
    assert out.collect()[0][0] == "x"


def test_non_text_columns_untouched(spark):
    df = spark.createDataFrame([(" a ", 1), (" a ", 1)], "s string, n int")
    out = cleaning.clean(df).collect()
    assert [tuple(r) for r in out] == [("a", 1)]


def test_clean_plan_has_one_shuffle(spark, sf001):
    from lakegate.plans import incidents as inc

    plan = inc.silver(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_silver_is_partition_independent(spark, sf001):
    from lakegate.plans import incidents as inc

    a = inc.silver_of(inc.bronze(spark, sf001).repartition(7))
    b = inc.silver_of(inc.bronze(spark, sf001).coalesce(1))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gold_sums_to_silver_with_modality(spark, sf001):
    from lakegate.plans import incidents as inc

    silver = inc.silver(spark, sf001)
    total = gold.cases_by_modality(silver).agg(F.sum("total_casos")).first()[0]
    assert total == silver.where(F.col("modalidad").isNotNull()).count()


def test_dedup_compares_rows_only_after_they_are_dealt_out(spark, capsys):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "")], "x string, y string")
    cleaning.dedup_rows(df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
    assert cleaning.dedup_rows(df).count() == 2


def test_raw_and_cleaned_copies_are_counted_with_one_shuffle(spark, capsys):
    from lakegate.plans import audits

    rows = spark.createDataFrame([("1", "x"), ("1", "x"), ("1", "x "), ("NA", None), (None, "1")], "a string, b string")
    copies = audits._copies(rows, ["a", "b"])
    copies.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    got = {(r.a, r.b): (r._rows, r._raw, r._empty) for r in copies.collect()}
    assert got == {("1", "x"): (3, 2, False), (None, None): (1, 1, True), (None, "1"): (1, 1, False)}


def test_rows_for_readers_equal_silver_and_move_only_what_is_read(golden, capsys):
    whole, read = cleaning.clean(golden), cleaning.clean_for_reading(golden)
    assert read.columns == whole.columns
    assert read.exceptAll(whole).count() == 0 and whole.exceptAll(read).count() == 0
    read.groupBy("sexo").count().explain("formatted")
    plan = capsys.readouterr().out
    moved = plan[plan.index("Exchange\nInput") :].splitlines()[1]
    assert "SEXO#" in moved and not any(f"{c}#" in moved for c in golden.columns if c != "SEXO")


def test_fingerprint_tells_null_empty_and_shifted_text_apart(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc"), (None, None), ("", "")]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(cleaning.fingerprint(["x", "y"]).alias("f")).distinct().count() == len(rows)


def test_only_rows_that_may_have_a_copy_are_moved(spark):
    rows = [(str(i), None, "x") for i in range(500)] + [("1", None, "x"), ("2", None, "x"), (None, "1", "x"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "`a.b` string, b string, c string")
    copied, alone = partners.split_shared(df, F.xxhash64(*[cleaning.quoted(c) for c in df.columns]))
    assert copied.count() < 20 and copied.count() + alone.count() == len(rows)
    got = cleaning.dedup_stored_rows(df)
    assert sorted(map(str, got.collect())) == sorted(map(str, df.distinct().collect()))
