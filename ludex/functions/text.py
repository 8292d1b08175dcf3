"""Text expressions for raw typed input and stored service replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: Unicode white space plus the four
# ASCII separator controls (U+001C to U+001F).
_SPACE = r"[\s\x{1C}-\x{1F}]"
_STRIP = rf"(?U)^{_SPACE}+|{_SPACE}+$"


def strip_space(s: Column) -> Column:
    """Remove leading and trailing whitespace of any script."""
    return F.regexp_replace(s, _STRIP, "")


def normalize_letter(guess: Column) -> Column:
    """A typed guess as a letter: stripped, upper-cased with full case mapping, null as ''."""
    return F.upper(strip_space(F.coalesce(guess, F.lit(""))))


def is_single_letter(s: Column) -> Column:
    """Exactly one character, and it is a letter of any script."""
    return s.rlike(r"^\p{L}$")


def parsed_json(body: Column) -> Column:
    """The body as a variant; null when it is null or not valid JSON."""
    return F.try_parse_json(body)


def json_string_at(v: Column, path: str) -> Column:
    """The JSON string at ``path`` of a variant; null when absent or not a string."""
    at = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(at) == F.lit("STRING"), F.try_variant_get(v, path, "string"))
