"""Learned values: greedy policy over a Q table, and stored value files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.board import empty_cells
from ludex.functions.text import parsed_json

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_OBJECT_START = r"^\s*\{"


def greedy_policy(positions: DataFrame, q: DataFrame, seed: int = 0) -> DataFrame:
    """Best move by Q for every position board (column ``state``).

    Each empty cell is worth its stored Q(state, cell), 0 if absent; the best cell has the
    highest value, ties to the lowest cell. A state with no stored entry at all is unknown:
    its move is the empty cell with the smallest md5 of (state, cell, seed), which is the
    same on every run and retry, and its q is 0.
    """
    q = q.select("state", F.col("action").cast("int").alias("cell"), F.col("q").cast("double"))
    known = q.select("state").distinct().withColumn("known", F.lit(True))
    moves = positions.select("state").distinct().select("state", F.explode(empty_cells(F.col("state"))).alias("cell"))
    scored = (
        moves.join(q, ["state", "cell"], "left")
        .join(known, "state", "left")
        .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
        .withColumn("value", F.coalesce(F.col("q"), F.lit(0.0)))
    )
    tiebreak = F.md5(F.concat_ws("|", F.col("state"), F.col("cell").cast("string"), F.lit(str(seed))))
    w = Window.partitionBy("state").orderBy(
        F.when(F.col("known"), -F.col("value")).otherwise(F.lit(0.0)),
        F.when(F.col("known"), F.col("cell")).otherwise(F.lit(0)),
        tiebreak,
    )
    return (
        scored.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(
            "state",
            "known",
            F.col("cell").cast("int").alias("best_cell"),
            F.when(F.col("known"), F.col("value")).otherwise(F.lit(0.0)).alias("q"),
        )
    )


def _numeric_at(entry, field: str, to: str):
    at = F.try_variant_get(entry, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(at).isin(*NUMERIC_VARIANT_TYPES) | F.startswith(F.schema_of_variant(at), F.lit("DECIMAL")),
                  F.try_variant_get(entry, f"$.{field}", to))


def _entries(body: Column) -> Column:
    """The entries of a JSON object text in their order, repeated keys included; null for any other text."""
    strict = {"allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string, variant>>", strict)
    return F.when((F.size(whole) == 1) & F.rlike(body, F.lit(_OBJECT_START)), F.map_entries(F.get(whole, F.lit(0))))


def parse_value_files(files: DataFrame) -> DataFrame:
    """Rows of JSON position-value files ``(file_name, body)``.

    A body that is null, empty, malformed or not a JSON object contributes no rows; each key
    of an object gives (file_name, state, value, count), with a missing or non-numeric value
    or count as null; of a repeated key the last entry counts. Adds nothing but the parsed rows; see ``empty_value_files``.
    """
    entries = files.select("file_name", F.posexplode(_entries(F.col("body"))).alias("at", "entry"))
    fields = F.struct(_numeric_at(F.col("entry.value"), "value", "double").alias("value"), _numeric_at(F.col("entry.value"), "count", "bigint").alias("count"))
    last = entries.select("file_name", "at", F.col("entry.key").alias("state"), fields.alias("fields")).groupBy("file_name", "state")
    return last.agg(F.max_by("fields", "at").alias("fields")).select("file_name", "state", "fields.value", "fields.count")


def empty_value_files(files: DataFrame) -> DataFrame:
    """Files that load as empty, with the reason (missing, blank, malformed, not_object or no_entries)."""
    entries = _entries(F.col("body"))
    reason = (
        F.when(F.col("body").isNull(), "missing")
        .when(F.trim(F.col("body")) == "", "blank")
        .when(F.size(entries) == 0, "no_entries")
        .when(entries.isNull() & (parsed_json(F.col("body")).isNull() | F.rlike("body", F.lit(_OBJECT_START))), "malformed")
        .when(entries.isNull(), "not_object")
    )
    return files.select("file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())
