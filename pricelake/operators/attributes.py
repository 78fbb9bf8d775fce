"""Queries over the free-form JSON ``attributes`` document of each product.

Each product's document is parsed once to a VARIANT; the path lookups,
type tests and explosions are built-in expressions that run on the
executors, so the work scales with the catalog and never leaves Spark.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import jsonpath as J


def _docs(products: DataFrame) -> DataFrame:
    return products.withColumn("_doc", J.parse("attributes"))


def json_extract_text(products: DataFrame, path: str = "$.brand") -> DataFrame:
    """Unquoted value at ``path`` for products whose document has a non-null one."""
    v = J.text(J.at(F.col("_doc"), path))
    return _docs(products).select("id", "name", v.alias("value")).where(F.col("value").isNotNull())


def json_extract_array(products: DataFrame, path: str = "$.colors") -> DataFrame:
    """Products whose value at ``path`` is an array, with the array as JSON text."""
    v = J.at(F.col("_doc"), path)
    return (_docs(products).where(J.kind(v) == "ARRAY")
            .select("id", "name", F.to_json(v).alias("colors_array")))


def json_contains(products: DataFrame, path: str = "$.colors", scalar: str = '"Red"') -> DataFrame:
    """Products whose value at ``path`` equals the JSON ``scalar`` or is an
    array holding an element equal to it (nested arrays are not searched)."""
    v = J.at(F.col("_doc"), path)
    target = F.parse_json(F.lit(scalar))
    hit = F.when(J.kind(v) == "ARRAY",
                 F.exists(J.as_elements(v), lambda e: F.coalesce(J.scalar_equals(e, target), F.lit(False))))
    hit = hit.otherwise(F.coalesce(J.scalar_equals(v, target), F.lit(False)))
    return _docs(products).where(hit).select("id", "name")


def json_explode_specs(products: DataFrame) -> DataFrame:
    """One row per element of each product's ``$.specs`` array."""
    specs = J.as_elements(J.at(F.col("_doc"), "$.specs"))
    exploded = _docs(products).select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                                      F.posexplode(specs).alias("spec_index", "_e"))
    is_obj = J.kind(F.col("_e")) == "OBJECT"
    return exploded.select(
        "product_id", F.col("spec_index").cast("int"), "product_name",
        F.when(is_obj, J.text(J.at(F.col("_e"), "$.name"))).alias("spec_name"),
        F.when(is_obj, J.text(J.at(F.col("_e"), "$.value"))).alias("spec_value"))


def json_flatten_typed(products: DataFrame) -> DataFrame:
    """Typed brand, weight, rating and review count from every object document."""
    d = F.col("_doc")
    brand = J.at(d, "$.brand")
    return (_docs(products).where(J.kind(d) == "OBJECT")
            .select("id", "name",
                    F.when(J.kind(brand) == "STRING", brand.cast("string")).alias("brand"),
                    J.to_number(J.at(d, "$.weight_g"), "decimal(10,2)").alias("weight_g"),
                    J.to_number(J.at(d, "$.rating_score"), "decimal(3,1)").alias("rating_score"),
                    J.to_number(J.at(d, "$.review_count"), "decimal(38,10)").try_cast("int").alias("review_count")))


def json_path_equals(products: DataFrame, path: str = "$.brand", value: str = "Lumo") -> DataFrame:
    """Products whose unquoted text at ``path`` equals ``value`` exactly."""
    v = J.text(J.at(F.col("_doc"), path))
    return (_docs(products).select("id", "sku", "name", v.alias("attr_value"))
            .where(F.col("attr_value") == F.lit(value)))


def with_brand(products: DataFrame) -> DataFrame:
    """The catalog with ``brand`` materialised from the document (null when absent)."""
    return _docs(products).withColumn("brand", J.text(J.at(F.col("_doc"), "$.brand"))).drop("_doc")


def json_keys(products: DataFrame) -> DataFrame:
    """Sorted top-level keys of every product whose document is a non-empty object."""
    keys = F.array_sort(F.map_keys(J.as_members(F.col("_doc"))))
    return (_docs(products).where(J.kind(F.col("_doc")) == "OBJECT")
            .select("id", keys.alias("available_attribute_keys"))
            .where(F.size("available_attribute_keys") > 0))


def json_length(products: DataFrame, more_than: int = 3) -> DataFrame:
    """Products whose object document has more than ``more_than`` members."""
    n = F.size(F.map_keys(J.as_members(F.col("_doc"))))
    return (_docs(products).where(J.kind(F.col("_doc")) == "OBJECT")
            .select("id", "name", n.cast("int").alias("attribute_count"))
            .where(F.col("attribute_count") > more_than))


def _like(pattern: str) -> re.Pattern:
    """A SQL LIKE pattern as a regular expression for the whole string."""
    parts = re.findall(r"\\.|.", pattern, re.S)
    wild = {"%": ".*", "_": "."}
    return re.compile("".join(wild.get(x) or re.escape(x[-1]) for x in parts), re.S)


def first_path(document, matches: re.Pattern) -> str | None:
    """Path of the first matching string of a parsed document, depth first:
    members by key, elements by index."""
    waiting = [("$", document)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, str) and matches.fullmatch(value):
            return path
        if isinstance(value, dict):
            waiting += [(f"{path}.{k}", value[k]) for k in sorted(value, reverse=True)]
        elif isinstance(value, list):
            waiting += [(f"{path}[{i}]", value[i]) for i in reversed(range(len(value)))]
    return None


def json_search(products: DataFrame, pattern: str = "Apple") -> DataFrame:
    """Path of the first string value matching a LIKE ``pattern``, at any depth.

    Every document is walked inside its own row, so neither the number of rows
    nor the size of documents is limited, and nothing is shuffled.
    """
    def run(batches):
        matches = _like(pattern)
        for batch in batches:
            paths = [first_path(json.loads(x.as_py()), matches) for x in batch["document"]]
            out = pa.RecordBatch.from_arrays([batch["id"], batch["name"], pa.array(paths, pa.string())],
                                             ["id", "name", "path_to_apple"])
            yield out.filter(pc.is_valid(out["path_to_apple"]))

    documents = products.select("id", "name", F.to_json(J.parse("attributes")).alias("document"))
    return documents.where(F.col("document").isNotNull()).mapInArrow(run, "id long, name string, path_to_apple string")
