"""Column roles, complete cases, task choice and feature layouts.

Roles depend only on the schema: numeric columns (integer, floating, decimal) and
categorical ones (string, boolean) in table order; the source column and excluded columns
take no role. The target is the first column whose trimmed, lower-cased name is 'target',
else the last numeric column, else the last column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGRESSION_MIN_DISTINCT = 11


@dataclass(frozen=True)
class Roles:
    target: str
    numeric: list[str]
    categorical: list[str]
    source: str | None = None
    excluded: list[str] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.numeric + self.categorical


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_categorical(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.BooleanType))


def select_roles(
    schema: T.StructType,
    source: str | None = None,
    exclude: Sequence[str] = (),
    target: str | None = None,
) -> Roles:
    """Assign roles from a schema; raises ValueError when no feature is left."""
    cols = [f for f in schema.fields if f.name != source and f.name not in exclude]
    if target is None:
        named = [f.name for f in cols if f.name.strip().lower() == "target"]
        numerics = [f.name for f in cols if is_numeric(f.dataType)]
        if named:
            target = named[0]
        elif numerics:
            target = numerics[-1]
        elif cols:
            target = cols[-1].name
        else:
            raise ValueError("the table has no columns to choose a target from")
    numeric = [f.name for f in cols if f.name != target and is_numeric(f.dataType)]
    categorical = [f.name for f in cols if f.name != target and is_categorical(f.dataType)]
    if not numeric and not categorical:
        raise ValueError("no feature columns besides the target")
    return Roles(target, numeric, categorical, source, [c for c in exclude if c in schema.names])


def roles_table(spark, schema: T.StructType, roles: Roles) -> DataFrame:
    """One row per column: column_name, position, role, feature_index."""
    index = {c: i for i, c in enumerate(roles.features)}
    rows = []
    for pos, f in enumerate(schema.fields, start=1):
        if f.name == roles.target:
            role = "target"
        elif f.name == roles.source:
            role = "source"
        elif f.name in roles.numeric:
            role = "numeric"
        elif f.name in roles.categorical:
            role = "categorical"
        else:
            role = "excluded"
        rows.append((f.name, pos, role, index.get(f.name)))
    return spark.createDataFrame(rows, "column_name string, position int, role string, feature_index int")


def present(df: DataFrame, name: str) -> Column:
    """Non-null, and not NaN for floating columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(df: DataFrame, names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & present(df, n)
    return cond


def complete_rows(df: DataFrame, roles: Roles, with_target: bool = True) -> DataFrame:
    cols = roles.features + ([roles.target] if with_target else [])
    return df.filter(all_present(df, cols))


def complete_counts(df: DataFrame, roles: Roles, by: str) -> DataFrame:
    """Per value of ``by``: all rows and complete rows, in one aggregate."""
    cond = all_present(df, roles.features + [roles.target])
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(cond).alias("n_complete"))


def as_text(df: DataFrame, name: str) -> Column:
    """A column as text for counting values: booleans 'true'/'false', -0.0 as 0.0."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(F.isnan(c), F.lit(None)).otherwise(c + F.lit(0.0))
    return c.cast("string")


def distinct_counts(df: DataFrame, candidates: Sequence[str], masks: dict[str, Column]) -> DataFrame:
    """Exact distinct non-null values of each candidate among rows where its mask holds.

    Values are unpivoted to (candidate, value) and de-duplicated with a partial
    aggregation, so the shuffle carries distinct pairs only.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("target"), F.when(masks[c], as_text(df, c)).alias("value")) for c in candidates])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.target", "p.value")
        .filter(F.col("value").isNotNull())
        .groupBy("target", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )


def task_column(numeric_target: bool, n_distinct: Column) -> Column:
    if not numeric_target:
        return F.lit("classification")
    return F.when(n_distinct >= REGRESSION_MIN_DISTINCT, "regression").otherwise("classification")


def label_codes(df: DataFrame, target: str) -> DataFrame:
    """Distinct labels as text sorted by code point, their 0-based codes and row counts."""
    counted = df.select(as_text(df, target).alias("label")).filter(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.orderBy("label")
    return counted.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def feature_slots(training: DataFrame, roles: Roles) -> DataFrame:
    """Vector layout: one slot per numeric feature, then one per categorical value seen in
    the training rows, values sorted by code point within each column."""
    spark = training.sparkSession
    n_num = len(roles.numeric)
    numeric = spark.createDataFrame(
        [(i, c, None) for i, c in enumerate(roles.numeric)], "slot int, column_name string, category string"
    )
    if not roles.categorical:
        return numeric
    order = {c: i for i, c in enumerate(roles.categorical)}
    pairs = F.explode(F.array(*[F.struct(F.lit(order[c]).alias("k"), F.lit(c).alias("column_name"), as_text(training, c).alias("category")) for c in roles.categorical]))
    values = training.select(pairs.alias("p")).select("p.*").distinct()
    per_col = values.groupBy("k").agg(F.count(F.lit(1)).alias("m"))
    offsets = per_col.withColumn(
        "offset", F.coalesce(F.sum("m").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    ranked = values.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("category")) - 1)
    cats = ranked.join(offsets, "k").select(
        (F.lit(n_num) + F.col("offset") + F.col("r")).cast("int").alias("slot"), "column_name", "category"
    )
    return numeric.unionByName(cats)


def align_schema(
    df: DataFrame, roles: Roles, keep: Sequence[str] = (), types: dict[str, str] | None = None
) -> DataFrame:
    """Add absent feature columns (0 for numeric, 'missing' for categorical) and select
    ``keep`` plus the features in model order. Present columns keep their values, nulls
    included. ``types`` gives the model's type of each feature for the added columns."""
    types = types or {}
    out = df
    for c in roles.numeric:
        if c not in df.columns:
            out = out.withColumn(c, F.lit(0).cast(types.get(c, "double")))
    for c in roles.categorical:
        if c not in df.columns:
            out = out.withColumn(c, F.lit("missing"))
    return out.select(*keep, *roles.features)
