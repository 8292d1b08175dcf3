"""Profiling and modelling jobs over the typed student table (``student_records``).

The model predicts ``score`` from the other columns, leaving out identifiers, free text and
the other labels; ``source_file`` names the file each row came from and is kept out of
every role. Reports are computed for all files at once, grouped by ``source_file``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions.text import strip_space
from ludex.functions.time import utc_date
from ludex.operators import features as ft
from ludex.operators import models as md
from ludex.operators import profile as pf
from ludex.operators.drift import feature_drift
from ludex.operators.importance import shuffled_errors
from ludex.session import checkpoint_dir, dataset_dir, read_table, work_dir

SOURCE = "source_file"
MODEL_EXCLUDE = ["record_id", "student_code", "remarks", "final_grade", "passed"]
PROFILE_EXCLUDE = ["record_id"]
TASK_CANDIDATES = ["score", "attendance_pct", "age", "tutoring_sessions", "final_grade", "passed"]
LABEL_TARGETS = ["final_grade", "passed"]
CLASS_TARGET = "final_grade"
FORESTS_AT_ONCE = 4


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_records")


def model_roles(schema: T.StructType) -> ft.Roles:
    return ft.select_roles(schema, source=SOURCE, exclude=MODEL_EXCLUDE)


def _with_target(roles: ft.Roles, target: str) -> ft.Roles:
    feats = [c for c in roles.features if c != target]
    return ft.Roles(target, [c for c in roles.numeric if c in feats], [c for c in roles.categorical if c in feats], roles.source)


def _together(spark: SparkSession, job, items: list) -> list:
    """The results of ``job`` for every item, a few at a time so that short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(FORESTS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(job), items))


def score_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score of each school by month (UTC), and its change since the school's last month with
    scores. Spellings of a school that differ in case or outer white space count as one."""
    scores = records(spark, folder).select("record_id", "school", "score").filter(F.col("score").isNotNull() & ~F.isnan("score"))
    dates = read_table(spark, folder, "score_dates").select("record_id", "scored_at").filter(F.col("scored_at").isNotNull())
    months = (
        scores.join(dates, "record_id")
        .groupBy(F.lower(strip_space(F.col("school"))).alias("school"), F.trunc(utc_date(F.col("scored_at")), "month").alias("month"))
        .agg(F.count("*").alias("n"), F.avg("score").alias("mean_score"))
    )
    earlier = F.lag("mean_score").over(Window.partitionBy("school").orderBy("month"))
    return months.withColumn("change", F.col("mean_score") - earlier)


def dated_scores(spark: SparkSession, folder: str) -> tuple[DataFrame, ft.Roles]:
    """Complete rows of the score model whose score has a date, with its ``month`` (UTC), and the model's roles."""
    df = records(spark, folder)
    roles = model_roles(df.schema)
    dates = read_table(spark, folder, "score_dates").filter(F.col("scored_at").isNotNull())
    months = dates.select("record_id", F.trunc(utc_date(F.col("scored_at")), "month").alias("month"))
    return ft.complete_rows(df, roles).join(months, "record_id").select("month", *roles.features, roles.target), roles


def backtest_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well the score forest predicts each month from all earlier ones.

    One row for each month but the first, with the forest's mean absolute error, that of always
    predicting the mean training score, and the forest's mean error with its sign.
    """
    checkpoint_dir(spark)
    rows, roles = dated_scores(spark, folder)
    rows = rows.checkpoint()
    counts = {r.month: r.n for r in rows.groupBy("month").agg(F.count("*").alias("n")).orderBy("month").collect()}
    schema = "month date, n_train bigint, n_test bigint, mae double, baseline_mae double, bias double"

    def tested(month):
        earlier = rows.where(F.col("month") < F.lit(month)).drop("month")
        mean = earlier.agg(F.avg(roles.target)).first()[0]
        error = F.col("prediction") - F.col(roles.target)
        scored = md.predict(md.fit(earlier, roles, task="regression"), rows.where(F.col("month") == F.lit(month)))
        figures = scored.agg(F.avg(F.abs(error)), F.avg(F.abs(F.col(roles.target) - mean)), F.avg(error)).first()
        return month, sum(n for m, n in counts.items() if m < month), counts[month], *figures

    return spark.createDataFrame(_together(spark, tested, list(counts)[1:]), schema)


def rank_score_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much the score forest relies on each feature for students that it has not seen.

    The forest learns from all months but the last and is tested on that one, with one feature's
    values dealt out anew at a time: the more its error grows, the more the feature matters.
    """
    checkpoint_dir(spark)
    rows, roles = dated_scores(spark, folder)
    rows = rows.checkpoint()
    first, last = rows.agg(F.min("month"), F.max("month")).first()
    if first == last:
        return spark.createDataFrame([], "feature string, mae double, mae_shuffled double, importance double, rank int")
    model = md.fit(rows.where(F.col("month") < F.lit(last)).drop("month"), roles, task="regression")
    errors = shuffled_errors(model, rows.where(F.col("month") == F.lit(last)).drop("month"))
    return errors.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


def compare_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score of each school beside what a forest trained on all other schools expects of its students.

    Spellings of a school that differ in case or outer white space count as one.
    """
    checkpoint_dir(spark)
    df = records(spark, folder)
    roles = model_roles(df.schema)
    complete = ft.complete_rows(df, roles).withColumn("school", F.lower(strip_space(F.col("school"))))
    rows = complete.select(*roles.features, roles.target).checkpoint()
    roles = ft.Roles(roles.target, roles.numeric, [c for c in roles.categorical if c != "school"], roles.source)
    score, expected = F.col(roles.target), F.col("prediction")
    schools = rows.groupBy("school").agg(F.count("*").alias("n"), F.avg(score).alias("mean")).orderBy("school").collect()

    def compared(found):
        school, n, mean = found
        figures = (None,) * 4
        if len(schools) > 1:
            others = rows.where(F.col("school") != school)
            usual = others.agg(F.avg(score)).first()[0]
            scored = md.predict(md.fit(others, roles, task="regression"), rows.where(F.col("school") == school))
            figures = scored.agg(F.avg(expected), F.avg(score) - F.avg(expected), F.avg(F.abs(score - expected)), F.avg(F.abs(score - usual))).first()
        return school, n, mean, *figures

    columns = "school string, n bigint, mean_score double, mean_expected double, difference double, mae double, baseline_mae double"
    return spark.createDataFrame(_together(spark, compared, schools), columns)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every column (target, numeric, categorical, source, excluded) from the schema."""
    schema = records(spark, folder).schema
    return ft.roles_table(spark, schema, ft.select_roles(schema, source=SOURCE, exclude=PROFILE_EXCLUDE))


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows and rows usable for training. Fails when no row is complete."""
    df = records(spark, folder)
    counts = ft.complete_counts(df, model_roles(df.schema), SOURCE)
    counts = counts.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else counts.cache()
    if (counts.agg(F.sum("n_complete")).first()[0] or 0) == 0:
        raise ValueError("no complete row in the table")
    return counts.select(F.col(SOURCE), "n_rows", "n_complete")


def infer_task(spark: SparkSession, folder: str) -> DataFrame:
    """Task for each candidate target from its distinct values among complete rows."""
    df = records(spark, folder)
    roles = model_roles(df.schema)
    masks = {c: ft.all_present(df, _with_target(roles, c).features + [c]) for c in TASK_CANDIDATES}
    counts = ft.distinct_counts(df, TASK_CANDIDATES, masks)
    numeric = spark.createDataFrame(
        [(c, ft.is_numeric(df.schema[c].dataType)) for c in TASK_CANDIDATES], "target string, numeric boolean"
    )
    joined = numeric.join(counts, "target", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)))
    task = F.when(F.col("numeric") & (F.col("n_distinct") >= ft.REGRESSION_MIN_DISTINCT), "regression").otherwise(
        "classification"
    )
    return joined.select("target", F.col("n_distinct").cast("long"), task.alias("task"))


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """0-based codes of the labels of final_grade and passed, sorted by code point."""
    df = records(spark, folder)
    roles = model_roles(df.schema)
    out = None
    for t in LABEL_TARGETS:
        rows = ft.complete_rows(df, _with_target(roles, t))
        part = ft.label_codes(rows, t).select(F.lit(t).alias("target"), "label", "code", "n")
        out = part if out is None else out.unionByName(part)
    return out


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vector slots: numerics, then one per categorical value seen in training."""
    df = records(spark, folder)
    roles = model_roles(df.schema)
    return ft.feature_slots(ft.complete_rows(df, roles), roles)


def align_to_student_model(spark: SparkSession, folder: str, table: DataFrame) -> DataFrame:
    """Pad ``table`` to the student model's features: record_id plus the features in model
    order, absent numeric features as 0 and absent categorical ones as 'missing'."""
    full = records(spark, folder).schema
    roles = model_roles(full)
    types = {c: full[c].dataType.simpleString() for c in roles.features}
    return ft.align_schema(table, roles, keep=["record_id"], types=types)


def overview(spark: SparkSession, folder: str) -> DataFrame:
    """Report header per file: rows, task, target, feature lists, whether it has the target."""
    df = records(spark, folder)
    roles = model_roles(df.schema)
    task, _, _ = md.choose_task(df, roles)
    return df.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(ft.present(df, roles.target)).alias("has_target")
    ).select(
        SOURCE,
        "n_rows",
        F.lit(task).alias("task"),
        F.lit(roles.target).alias("target"),
        F.array(*[F.lit(c) for c in roles.numeric]).cast("array<string>").alias("numeric_features"),
        F.array(*[F.lit(c) for c in roles.categorical]).cast("array<string>").alias("categorical_features"),
        "has_target",
    )


def histograms(spark: SparkSession, folder: str, max_cols: int = 4, bins: int = pf.BINS) -> DataFrame:
    """30-bin histograms of the first four numeric columns (target included) of each file."""
    df = records(spark, folder)
    cols = [f.name for f in df.schema.fields if f.name not in PROFILE_EXCLUDE and f.name != SOURCE and ft.is_numeric(f.dataType)]
    return pf.histograms(df, SOURCE, cols[:max_cols], bins).withColumnRenamed("source", SOURCE)


def top_categories(spark: SparkSession, folder: str, max_cols: int = 3, k: int = 10) -> DataFrame:
    """Ten most frequent values of the first three categorical columns of each file."""
    df = records(spark, folder)
    cols = [f.name for f in df.schema.fields if f.name != SOURCE and ft.is_categorical(f.dataType)]
    return pf.top_categories(df, SOURCE, cols[:max_cols], k).withColumnRenamed("source", SOURCE)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing and exact distinct counts and type of every column of every file."""
    return pf.column_profile(records(spark, folder), SOURCE).withColumnRenamed("source", SOURCE)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts and quartiles of every column in one pass."""
    return pf.approx_column_profile(records(spark, folder))


def report_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each file's features are from the rows that the score model was trained on."""
    checkpoint_dir(spark)
    df = records(spark, folder)
    return feature_drift(df, model_roles(df.schema), SOURCE).withColumnRenamed("source", SOURCE)


def student_bundle(spark: SparkSession, folder: str, bundle: str | None = None, retrain: bool = False) -> md.Bundle:
    df = records(spark, folder)
    return md.train_or_load(spark, df, model_roles(df.schema), bundle or dataset_dir(spark, "student_model", folder), retrain)


def class_bundle(spark: SparkSession, folder: str, bundle: str | None = None, retrain: bool = False) -> md.Bundle:
    df = records(spark, folder)
    roles = _with_target(model_roles(df.schema), CLASS_TARGET)
    path = bundle or dataset_dir(spark, "grade_model", folder)
    return md.train_or_load(spark, df, roles, path, retrain, task="classification")


def train_student_model(spark: SparkSession, folder: str, bundle: str | None = None, retrain: bool = False) -> DataFrame:
    """Train (or reuse) the score forest and return its one-row metadata."""
    return md.meta_frame(spark, student_bundle(spark, folder, bundle, retrain))


def _actual(df: DataFrame, col: str):
    return F.when(ft.present(df, col), F.col(col).cast("double"))


def score_student_records(
    spark: SparkSession, folder: str, bundle: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score every row with the saved bundle; rows missing a feature get no prediction.
    Writes the scored rows partitioned by source file and returns them."""
    b = student_bundle(spark, folder, bundle)
    df = records(spark, folder)
    scored = md.predict(b, df).select("record_id", SOURCE, _actual(df, "score").alias("actual"), "prediction")
    path = f"{(out_dir or work_dir(spark, 'scored_students')).rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    scored.write.partitionBy(SOURCE).parquet(path)
    return spark.read.schema(scored.schema).parquet(path).select("record_id", SOURCE, "actual", "prediction")


def train_regressor(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    """In-sample predictions of the score forest on its training rows."""
    b = student_bundle(spark, folder, bundle)
    df = records(spark, folder)
    training = ft.complete_rows(df, b.roles)
    return md.predict(b, training).select("record_id", _actual(training, "score").alias("actual"), "prediction")


def train_classifier(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    """In-sample predicted final grades of the grade forest on its training rows."""
    b = class_bundle(spark, folder, bundle)
    df = records(spark, folder)
    training = ft.complete_rows(df, b.roles)
    return md.predict(b, training).select("record_id", F.col(CLASS_TARGET).alias("actual"), "prediction", "code")


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """(actual, predicted) score pairs of rows that have both."""
    s = score_student_records(spark, folder)
    return s.filter(F.col("actual").isNotNull() & F.col("prediction").isNotNull()).select(
        "record_id", SOURCE, "actual", F.col("prediction").alias("predicted")
    )


def residual_histogram(spark: SparkSession, folder: str, bins: int = pf.BINS) -> DataFrame:
    """30-bin histogram per file of predicted minus actual score."""
    pairs = actual_vs_predicted(spark, folder)
    values = pairs.select(
        F.col(SOURCE).alias("source"), F.lit("residual").alias("column_name"), (F.col("predicted") - F.col("actual")).alias("value")
    )
    return pf.histograms_of(values, bins).select(F.col("source").alias(SOURCE), "bin", "lower", "upper", "n")


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each predicted grade occurs per file, most frequent first."""
    b = class_bundle(spark, folder)
    scored = md.predict(b, records(spark, folder)).filter(F.col("prediction").isNotNull())
    counted = scored.groupBy(SOURCE, "prediction").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(SOURCE).orderBy(F.desc("n"), F.asc("prediction"))
    return counted.withColumn("rank", F.row_number().over(w).cast("int"))
