import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.operators import features as ft
from ludex.plans import students as st
from ludex.plans import students_sql as sql
from tests.oracle import assert_same


def test_roles_from_schema(spark):
    df = spark.createDataFrame([(1.0, "n", True, 50)], "hours double, school string, passed boolean, score bigint")
    r = ft.select_roles(df.schema)
    assert (r.target, r.numeric, r.categorical) == ("score", ["hours"], ["school", "passed"])
    named = spark.createDataFrame([(1, "a", 2)], "x bigint, ` Target ` string, y bigint").schema
    assert ft.select_roles(named).target == " Target "
    text_only = spark.createDataFrame([("a", "b")], "a string, b string").schema
    assert ft.select_roles(text_only).target == "b"
    with pytest.raises(ValueError):
        ft.select_roles(spark.createDataFrame([(1,)], "a bigint").schema)


def test_select_features_roles(spark, sf01):
    rows = {r.column_name: r for r in st.select_features(spark, sf01).collect()}
    assert rows["score"].role == "target" and rows["source_file"].role == "source" and rows["record_id"].role == "excluded"
    assert rows["age"].feature_index == 0 and rows["student_code"].role == "categorical"
    assert rows["student_code"].feature_index == 5


def test_student_histograms_sum_to_counts(spark, sf01):
    h = st.histograms(spark, sf01)
    assert sorted(r.column_name for r in h.select("column_name").distinct().collect()) == sorted(
        ["age", "hours_studied", "attendance_pct", "sleep_hours"]
    )
    df = st.records(spark, sf01)
    want = {(r.source_file, "hours_studied"): r.n for r in df.filter(~F.isnan("hours_studied") & F.col("hours_studied").isNotNull()).groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    got = {(r.source_file, r.column_name): r.n for r in h.groupBy("source_file", "column_name").agg(F.sum("n").alias("n")).collect()}
    for k, v in want.items():
        assert got[k] == v


CASES = [
    ("complete_cases", sql.COMPLETE_CASES_SQL),
    ("infer_task", sql.INFER_TASK_SQL),
    ("encode_labels", sql.ENCODE_LABELS_SQL),
    ("top_categories", sql.TOP_CATEGORIES_SQL),
    ("column_profile", sql.COLUMN_PROFILE_SQL),
    ("overview", sql.OVERVIEW_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, query):
    assert_same(getattr(st, name)(spark, sf01), sf01, query)


def test_encode_features_layout(spark, sf01):
    slots = st.encode_features(spark, sf01).orderBy("slot").collect()
    assert [s.slot for s in slots] == list(range(len(slots)))
    assert [s.column_name for s in slots[:5]] == ["age", "hours_studied", "attendance_pct", "sleep_hours", "tutoring_sessions"]
    schools = [s.category for s in slots if s.column_name == "school"]
    assert schools == sorted(schools)
    assert [s.category for s in slots if s.column_name == "internet_access"] == ["false", "true"]


def test_forest_laws(spark, sf01, scratch):
    meta = st.train_student_model(spark, sf01, bundle=f"{scratch}/m").first()
    assert meta.task == "regression" and meta.target == "score" and meta.labels == []
    again = st.train_student_model(spark, sf01, bundle=f"{scratch}/m").first()
    assert again == meta
    pred = st.train_regressor(spark, sf01, bundle=f"{scratch}/m")
    r = pred.agg(F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"), F.avg("actual").alias("m"),
                 F.min("actual").alias("lo"), F.max("actual").alias("hi"),
                 F.min("prediction").alias("plo"), F.max("prediction").alias("phi")).first()
    mad = pred.agg(F.avg(F.abs(F.col("actual") - F.lit(r.m)))).first()[0]
    assert r.mae < 0.8 * mad and r.lo <= r.plo and r.phi <= r.hi
    scored = st.score_student_records(spark, sf01, bundle=f"{scratch}/m", out_dir=f"{scratch}/s")
    assert scored.count() == st.records(spark, sf01).count()
    df = st.records(spark, sf01)
    roles = st.model_roles(df.schema)
    joined = scored.join(df.select("record_id", ft.all_present(df, roles.features).alias("ok")), "record_id")
    assert joined.filter(F.col("ok") != F.col("prediction").isNotNull()).count() == 0
    rescored = st.score_student_records(spark, sf01, bundle=f"{scratch}/m", out_dir=f"{scratch}/s2")
    diff = scored.alias("a").join(rescored.alias("b"), "record_id").filter(~F.col("a.prediction").eqNullSafe(F.col("b.prediction")))
    assert diff.count() == 0


def test_classifier_beats_majority(spark, sf01, scratch):
    pred = st.train_classifier(spark, sf01, bundle=f"{scratch}/c")
    n = pred.count()
    acc = pred.filter(F.col("actual") == F.col("prediction")).count() / n
    top = pred.groupBy("actual").count().agg(F.max("count")).first()[0] / n
    assert acc > top
    labels = sorted(r.actual for r in pred.select("actual").distinct().collect())
    assert pred.filter(F.col("prediction") != F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("code") + 1)).count() == 0


def test_approx_profile_bounds(spark, sf01):
    df = st.records(spark, sf01)
    got = {r.column_name: r for r in st.approx_column_profile(spark, sf01).collect()}
    assert set(got) == set(df.columns)
    for c in ["age", "score", "school", "student_code"]:
        ok = ft.present(df, c)
        exact = df.filter(ok).select(ft.as_text(df, c)).distinct().count()
        assert abs(got[c].distinct_est - exact) <= 0.05 * exact
        assert got[c].n_missing == df.filter(~ok).count()
    vals = sorted(r[0] for r in df.filter(ft.present(df, "score")).select("score").collect())
    n = len(vals)
    for q, v in ((0.25, got["score"].q25), (0.5, got["score"].median), (0.75, got["score"].q75)):
        lo = vals.index(v)
        hi = n - 1 - vals[::-1].index(v)
        assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n
    assert got["school"].median is None


@pytest.mark.parametrize("name,query", [("histograms", sql.HISTOGRAMS_SQL), ("encode_features", sql.ENCODE_FEATURES_SQL)])
def test_more_reference_sql(spark, sf01, name, query):
    assert_same(getattr(st, name)(spark, sf01), sf01, query)


@pytest.mark.parametrize(
    "name,query",
    CASES + [("histograms", sql.HISTOGRAMS_SQL), ("encode_features", sql.ENCODE_FEATURES_SQL)],
    ids=[c[0] for c in CASES] + ["histograms", "encode_features"],
)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, query):
    folder = f"{data_root}/odd"
    assert_same(getattr(st, name)(spark, folder), folder, query)
