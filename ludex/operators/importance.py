"""Feature importance by permutation: what a model's error gains when one feature's values are dealt out anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.models import Bundle, predict
from ludex.operators.ordered import running_sums

_BUCKET_BITS = 10


def shuffled_errors(model: Bundle, rows: DataFrame, deals: int = 5) -> DataFrame:
    """One row for each feature of a regression ``model``, tested on the complete ``rows``.

    ``mae`` is the error on the rows as they are, ``mae_shuffled`` the error with the feature's
    values dealt out among the same rows, each used once, on average over ``deals`` deals, and
    ``importance`` the difference. The same rows give the same deals. No rows give no result.
    """
    roles = model.roles
    stored = F.abs(F.col("prediction") - F.col(roles.target))
    tested = predict(model, rows.select(*roles.features, roles.target)).withColumn("_error", stored).drop("prediction").checkpoint()

    # Every deal numbers the rows in an order drawn by hash; a row gets the values of the one with its number in the
    # first order. Equal rows can swap numbers, which changes nothing.
    orders = tested.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(deals)))).withColumn("_one", F.lit(1))
    orders = orders.withColumn("_order", F.xxhash64("_deal", *roles.features, roles.target))
    orders = orders.withColumn("_bucket", F.shiftright("_order", 64 - _BUCKET_BITS))
    numbered = running_sums(orders, "_deal", "_bucket", ["_order"], ["_one"]).withColumnRenamed("_one_running", "_number")
    donors = numbered.where("_deal > 0").select("_number", F.struct(*roles.features).alias("_dealt"))
    pairs = numbered.where("_deal = 0").select(*tested.columns, "_number").join(donors, "_number")

    each = pairs.withColumn("_feature", F.explode(F.array(*(F.lit(c) for c in roles.features))))
    changed = [F.when(F.col("_feature") == c, F.col("_dealt")[c]).otherwise(F.col(c)).alias(c) for c in roles.features]
    scored = predict(model, each.select(*changed, roles.target, "_error", F.col("_feature").alias("feature")))
    importance, mae = F.avg(stored - F.col("_error")), F.lit(tested.agg(F.avg("_error")).first()[0])
    return scored.groupBy("feature").agg(importance.alias("importance")).select("feature", mae.alias("mae"), (mae + F.col("importance")).alias("mae_shuffled"), "importance")
