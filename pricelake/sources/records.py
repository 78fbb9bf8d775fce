"""Canonical scraped records: defaults, validation and transformation.

A canonical record is what a feed produces for one item: ``source_id,
name, price, currency, category, in_stock, description, image_url,
attributes`` plus where it came from (``source``, ``scraped_at``) and its
place in the load (``batch_id``, ``seq``). These steps are column
expressions over whole batches; they run fused in one stage after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import columns as C
from pricelake.functions import jsonpath as J

RECORD_KEY = ["batch_id", "seq"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (batch_id, seq); rows sharing it are delivered copies."""
    return records.dropDuplicates(RECORD_KEY)


def conform(records: DataFrame) -> DataFrame:
    """Fill absent optional fields with their defaults."""
    return records.select(
        *[c for c in records.columns if c not in
          ("currency", "in_stock", "category", "description", "image_url", "attributes")],
        F.coalesce("currency", F.lit("USD")).alias("currency"),
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("in_stock", F.lit(True)).alias("in_stock"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("image_url", F.lit("")).alias("image_url"),
        F.coalesce("attributes", F.lit("{}")).alias("attributes"),
    )


CONFORMED_COLUMNS = ["batch_id", "seq", "source", "scraped_at", "source_id", "name", "price", "currency",
                     "category", "in_stock", "description", "image_url", "attributes"]


def conform_records(records: DataFrame) -> DataFrame:
    return conform(distinct_records(records)).select(*CONFORMED_COLUMNS)


def reject_reason(name: Column, price: Column) -> Column:
    """'blank_name', then 'bad_price' (null, negative, NaN, infinite or too
    large for decimal(10,2)); null for a valid record. Zero is valid."""
    bad_price = (price.isNull() | F.isnan(price) | (F.abs(price) == float("inf")) | (price < 0)
                 | (price > F.lit(C.MAX_MONEY)))
    return (F.when(name.isNull() | C.is_blank(name), F.lit("blank_name"))
            .when(bad_price, F.lit("bad_price")))


def validate_records(records: DataFrame) -> DataFrame:
    return distinct_records(records).select(
        *RECORD_KEY, reject_reason(F.col("name"), F.col("price")).alias("reject_reason"))


def clean_attributes(attributes: Column, description: Column) -> Column:
    """Drop top-level nulls, blank strings and empty arrays; set
    ``description_length`` when the description is not empty.

    Null or non-object documents count as ``{}``. Values keep their JSON
    types, so ``0``, ``false``, ``{}`` and nested nulls stay.
    """
    empty = F.try_variant_get(F.parse_json(F.lit("{}")), "$", "map<string,variant>")
    members = F.coalesce(J.as_members(J.parse(attributes)), empty)

    def keep(_k: Column, v: Column) -> Column:
        k = J.kind(v)
        blank = (k == "STRING") & C.is_blank(v.cast("string"))
        empty_array = (k == "ARRAY") & (F.size(J.as_elements(v)) == 0)
        return ~((k == "NULL") | blank | empty_array)

    kept = F.map_filter(members, keep)
    with_length = F.map_concat(
        F.map_filter(kept, lambda k, _v: k != F.lit("description_length")),
        F.create_map(F.lit("description_length"), F.length(description).cast("variant")))
    has_description = description.isNotNull() & (description != "")
    return F.to_json(F.when(has_description, with_length).otherwise(kept))


def _load_ready() -> list[Column]:
    """The columns of load-ready rows, but for those that every record keeps."""
    currency = F.when(F.col("currency").isNull() | (F.col("currency") == ""), F.lit("USD")).otherwise(F.col("currency"))
    return [
        C.generate_sku("source", "source_id").alias("sku"),
        C.normalize_name("name").alias("name"),
        C.clean_price("price").alias("price"),
        currency.alias("currency"),
        C.normalize_category("category").alias("category"),
        F.col("in_stock"),
        clean_attributes(F.col("attributes"), F.col("description")).alias("attributes_json"),
    ]


def transform(conformed: DataFrame) -> DataFrame:
    """Load-ready rows from conformed records that pass validation."""
    valid = conformed.where(reject_reason(F.col("name"), F.col("price")).isNull())
    return valid.select(*RECORD_KEY, "source", "scraped_at", *_load_ready())


def judged(conformed: DataFrame, *kept: str) -> DataFrame:
    """All conformed records with ``reject_reason``, and load-ready where that is null.
    Columns named in ``kept`` stay."""
    names = ["sku", "name", "price", "currency", "category", "in_stock", "attributes_json"]
    reason = reject_reason(F.col("name"), F.col("price"))
    return conformed.select(*RECORD_KEY, "source", "scraped_at", *kept, reason.alias("reject_reason"),
                            *[F.when(reason.isNull(), c).alias(n) for n, c in zip(names, _load_ready())])


def transform_records(records: DataFrame) -> DataFrame:
    return transform(conform_records(records))


def _per_record(records: DataFrame, expr: Column, name: str) -> DataFrame:
    return distinct_records(records).select(*RECORD_KEY, expr.alias(name))


def normalize_name(records: DataFrame) -> DataFrame:
    return _per_record(records, C.normalize_name("name"), "name_clean")


def generate_sku(records: DataFrame) -> DataFrame:
    return _per_record(records, C.generate_sku("source", "source_id"), "sku")


def clean_price(records: DataFrame) -> DataFrame:
    return _per_record(records, C.clean_price("price"), "price_clean")


def normalize_category(records: DataFrame) -> DataFrame:
    return _per_record(records, C.normalize_category("category"), "category_clean")


def clean_attributes_of(records: DataFrame) -> DataFrame:
    return _per_record(records, clean_attributes(F.col("attributes"), F.col("description")), "attributes_json")


# Reference SQL (DuckDB) for the record rules that SQL states exactly. The
# character class lists the same whitespace as the column functions.
_WS_SQL = (r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

CONFORM_RECORDS_SQL = """
SELECT DISTINCT batch_id, seq, source, scraped_at, source_id, name, price, coalesce(currency, 'USD') AS currency,
       coalesce(category, '') AS category, coalesce(in_stock, true) AS in_stock,
       coalesce(description, '') AS description, coalesce(image_url, '') AS image_url,
       coalesce(attributes, '{}') AS attributes
FROM scraped_records
"""

VALIDATE_RECORDS_SQL = f"""
SELECT DISTINCT batch_id, seq,
       CASE WHEN name IS NULL OR regexp_full_match(name, '{_WS_SQL}*') THEN 'blank_name'
            WHEN price IS NULL OR isnan(price) OR isinf(price) OR price < 0 OR price > 99999999.99
              THEN 'bad_price' END AS reject_reason
FROM scraped_records
"""

NORMALIZE_NAME_SQL = f"""
SELECT DISTINCT batch_id, seq,
       trim(regexp_replace(name, '{_WS_SQL}+', ' ', 'g')) AS name_clean
FROM scraped_records
"""

CLEAN_PRICE_SQL = """
SELECT DISTINCT batch_id, seq,
       CASE WHEN price IS NULL OR price < 0 THEN CAST(0 AS DECIMAL(10,2))
            WHEN isnan(price) OR isinf(price) THEN NULL
            ELSE TRY_CAST(printf('%.2f', price) AS DECIMAL(10,2)) END AS price_clean
FROM scraped_records
"""
