"""Column helpers for JSON attribute documents, built on Spark's VARIANT type.

Documents are parsed once with ``try_parse_json``: unparseable text becomes
null instead of failing the job, and values keep their JSON types, so ``1``
and ``"1"`` stay different.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")
# A string that reads wholly as a decimal number (optional sign and exponent).
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(c) -> Column:
    """JSON text as a variant; null for null or unparseable text."""
    return F.try_parse_json(_col(c))


def at(doc: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b[0]`` syntax); null when absent."""
    return F.try_variant_get(doc, path, "variant")


def kind(v: Column) -> Column:
    """Top-level JSON kind: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN or NULL."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(F.is_variant_null(v), F.lit("NULL"))
            .when(s.startswith("OBJECT"), F.lit("OBJECT"))
            .when(s.startswith("ARRAY"), F.lit("ARRAY"))
            .when(s == "STRING", F.lit("STRING"))
            .when(s == "BOOLEAN", F.lit("BOOLEAN"))
            .when(F.regexp_extract(s, r"^([A-Z]+)", 1).isin(*NUMERIC_KINDS), F.lit("NUMBER"))
            .otherwise(s))


def text(v: Column) -> Column:
    """Unquoted text of a value: the string itself for strings, JSON text for
    numbers, booleans, objects and arrays; null for JSON null or absence."""
    k = kind(v)
    return (F.when(k.isNull() | (k == "NULL"), F.lit(None).cast("string"))
            .when(k == "STRING", v.cast("string"))
            .otherwise(F.to_json(v)))


def as_members(doc: Column) -> Column:
    """The top-level members of an object document as map<string, variant>."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def as_elements(v: Column) -> Column:
    """The elements of an array value as array<variant>."""
    return F.try_variant_get(v, "$", "array<variant>")


def scalar_equals(v: Column, target: Column) -> Column:
    """JSON equality of two scalars: same kind and same value (1 equals 1.0,
    the string "1" does not equal the number 1; strings compare exactly)."""
    kv, kt = kind(v), kind(target)
    same = lambda as_type: F.try_variant_get(v, "$", as_type) == F.try_variant_get(target, "$", as_type)
    # Doubles cannot tell large integers apart; decimals do where both fit.
    number = same("double") & F.coalesce(same("decimal(38,10)"), F.lit(True))
    return (kv == kt) & (
        F.when(kv == "STRING", v.cast("string") == target.cast("string"))
        .when(kv == "BOOLEAN", F.try_variant_get(v, "$", "boolean") == F.try_variant_get(target, "$", "boolean"))
        .when(kv == "NUMBER", number)
        .when(kv == "NULL", F.lit(True))
        .otherwise(F.lit(False)))


def to_number(v: Column, decimal_type: str) -> Column:
    """A JSON number, or a string that reads wholly as a number, cast to
    ``decimal_type`` rounding half away from zero; null otherwise."""
    k = kind(v)
    wide = "decimal(38,26)"  # fine enough that only the last cast rounds
    from_number = F.try_variant_get(v, "$", wide)
    s = v.cast("string")
    from_text = F.when(F.regexp_like(s, F.lit(NUMERIC_TEXT)), s.try_cast(wide))
    return (F.when(k == "NUMBER", from_number).when(k == "STRING", from_text)
            .otherwise(F.lit(None).cast(wide))).try_cast(decimal_type)
