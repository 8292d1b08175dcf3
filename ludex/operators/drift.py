"""How far the values of features in each part of a table are from those that a model was trained on.

All figures come from counts of different values. Their running sums are taken over ranges of
values, so a feature with as many values as rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.features import Roles, all_present, as_text, present
from ludex.operators.ordered import running_sums


def _counts(df: DataFrame, by: str, names: list[str], trained, value) -> DataFrame:
    """``source``, ``feature`` and ``value`` with the number of rows (``n``) and of training rows (``trained``)."""
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.when(present(df, c), value(c)).alias("value")) for c in names)))
    rows = df.select(F.col(by).alias("source"), trained.cast("long").alias("trained"), cells.alias("cell")).where("cell.value is not null")
    return rows.groupBy("source", "cell.feature", "cell.value").agg(F.count("*").alias("n"), F.sum("trained").alias("trained"))


def _share(counts: DataFrame) -> DataFrame:
    """``counts`` with all rows of the part's feature (``n_values``), and for each value all training rows that
    have it (``trained``) and that have any (``all_trained``)."""
    values = counts.groupBy("feature", "value").agg(F.sum("trained").alias("trained"))
    totals = values.groupBy("feature").agg(F.sum("trained").alias("all_trained"))
    sizes = counts.groupBy("source", "feature").agg(F.sum("n").alias("n_values"))
    return counts.drop("trained").join(values, ["feature", "value"]).join(totals, "feature").join(sizes, ["source", "feature"])


def _numeric(counts: DataFrame) -> DataFrame:
    """The largest difference between the shares of values up to any number, which lies at or just below a value of the part."""
    values = counts.groupBy("feature", "value").agg(F.sum("trained").alias("trained"))
    values = values.repartitionByRange("feature", "value").withColumn("piece", F.spark_partition_id()).checkpoint()
    upto = running_sums(values, "feature", "piece", ["value"], ["trained"]).drop("trained")
    rows = _share(counts).join(upto, ["feature", "value"]).withColumn("of", F.struct("source", "feature"))
    rows = running_sums(rows, "of", "piece", ["value"], ["n"])
    at = F.col("n_running") / F.col("n_values") - F.try_divide("trained_running", "all_trained")
    below = (F.col("n_running") - F.col("n")) / F.col("n_values") - F.try_divide(F.col("trained_running") - F.col("trained"), "all_trained")
    return rows.groupBy("source", "feature").agg(F.first("n_values").alias("n_values"), F.max(F.greatest(F.abs(at), F.abs(below))).alias("drift"))


def _categorical(counts: DataFrame) -> DataFrame:
    """Half the summed differences between the shares of each value; values that the part lacks count with their training share."""
    own, trained = F.col("n") / F.col("n_values"), F.try_divide("trained", "all_trained")
    half = (1 + F.sum(F.abs(own - trained) - trained)) / 2
    return _share(counts).groupBy("source", "feature").agg(F.first("n_values").alias("n_values"), half.alias("drift"))


def feature_drift(df: DataFrame, roles: Roles, by: str) -> DataFrame:
    """One row for each value of ``by`` and feature: ``source``, ``feature``, ``n_values`` and ``drift``, from 0 to 1.

    ``drift`` compares the part's values with those of the rows that a model with these ``roles`` is trained
    on. It is null where either side has none.
    """
    trained, parts = all_present(df, [*roles.features, roles.target]), []
    if roles.numeric:
        parts.append(_numeric(_counts(df, by, roles.numeric, trained, lambda c: F.col(c).cast("double") + 0.0)))
    if roles.categorical:
        parts.append(_categorical(_counts(df, by, roles.categorical, trained, lambda c: as_text(df, c))))
    found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    grid = df.select(F.col(by).alias("source")).distinct().withColumn("feature", F.explode(F.array(*map(F.lit, roles.features))))
    bounded = F.least(F.greatest("drift", F.lit(0.0)), F.lit(1.0))  # sums of shares can pass by a rounding error
    return grid.join(found, ["source", "feature"], "left").select(
        "source", "feature", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"), F.when(F.col("drift").isNotNull(), bounded).alias("drift")
    )
