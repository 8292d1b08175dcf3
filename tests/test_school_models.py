import pytest
from pyspark.sql import functions as F
from ludex.operators.features import Roles
from ludex.plans import students


def test_schools_against_the_others(spark, sf001, tmp_path):
    got = {r.school: r for r in students.compare_schools(spark, sf001).collect()}
    assert sum(r.mae * r.n for r in got.values()) < sum(r.baseline_mae * r.n for r in got.values())
    assert all(r.difference == pytest.approx(r.mean_score - r.mean_expected) for r in got.values())

    # Higher scores of one school, made up for this test, don't change what is expected of it.
    name = min(got)
    of_school = F.lower(F.trim("school")) == name
    rows = spark.read.parquet(f"{sf001}/student_records.parquet")
    one_more = F.when(of_school, F.col("score") + 10).otherwise(F.col("score"))
    rows.withColumn("score", one_more).where(of_school | (F.lower(F.trim("school")) == max(got))).write.parquet(f"{tmp_path}/two/student_records.parquet")
    rows.where(of_school | (F.lower(F.trim("school")) == max(got))).write.parquet(f"{tmp_path}/as-is/student_records.parquet")
    changed, stored = ({r.school: r for r in students.compare_schools(spark, f"{tmp_path}/{part}").collect()} for part in ("two", "as-is"))
    assert changed[name].mean_expected == pytest.approx(stored[name].mean_expected)
    assert changed[name].difference == pytest.approx(stored[name].difference + 10)

    rows.where(of_school).write.parquet(f"{tmp_path}/one/student_records.parquet")
    alone = students.compare_schools(spark, f"{tmp_path}/one").collect()
    assert [tuple(r)[3:] for r in alone] == [(None,) * 4]


def test_score_drivers(spark, sf001):
    got = students.rank_score_drivers(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and got[0].importance > 0
    assert all(r.mae_shuffled == pytest.approx(r.mae + r.importance) for r in got) and len({r.mae for r in got}) == 1
    assert sorted(r.feature for r in got) == sorted(students.model_roles(students.records(spark, sf001).schema).features)
