"""Declared schemas of the stored tables and of the landed inputs.

Tables are always read with these schemas, never with an inferred one.
Timestamps are ``TIMESTAMP_NTZ`` holding UTC wall-clock time; money is
``decimal(10,2)``; percent changes are ``decimal(14,2)`` because a price can
rise by more than 999.99 percent.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
PCT = T.DecimalType(14, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPETITORS = _schema(("id", ID), ("name", T.StringType()), ("base_url", T.StringType()),
                      ("created_at", TS))

CATEGORIES = _schema(("id", ID), ("name", T.StringType()))

PRODUCTS = _schema(("id", ID), ("sku", T.StringType()), ("name", T.StringType()),
                   ("category_id", ID), ("attributes", T.StringType()),
                   ("source_competitor_id", ID), ("first_seen_at", TS), ("updated_at", TS))

PRICE_HISTORY = _schema(("id", ID), ("product_id", ID), ("competitor_id", ID), ("price", MONEY),
                        ("currency", T.StringType()), ("in_stock", T.BooleanType()),
                        ("scraped_at", TS))

PRICE_ALERTS = _schema(("id", ID), ("product_id", ID), ("competitor_id", ID),
                       ("alert_type", T.StringType()), ("old_price", MONEY), ("new_price", MONEY),
                       ("pct_change", PCT), ("created_at", TS))

SCRAPE_RUNS = _schema(("id", ID), ("competitor_id", ID), ("started_at", TS), ("completed_at", TS),
                      ("products_scraped", T.IntegerType()), ("status", T.StringType()),
                      ("error_message", T.StringType()))

FEED_PAYLOADS = _schema(("payload_id", ID), ("source", T.StringType()), ("feed", T.StringType()),
                        ("fetched_at", TS), ("status_code", T.IntegerType()),
                        ("body", T.StringType()))

SCRAPED_RECORDS = _schema(("batch_id", ID), ("seq", ID), ("source", T.StringType()),
                          ("scraped_at", TS), ("source_id", T.StringType()),
                          ("name", T.StringType()), ("price", T.DoubleType()),
                          ("currency", T.StringType()), ("category", T.StringType()),
                          ("in_stock", T.BooleanType()), ("description", T.StringType()),
                          ("image_url", T.StringType()), ("attributes", T.StringType()))

ATTRIBUTE_PATCHES = _schema(("patch_id", ID), ("product_id", ID), ("patch", T.StringType()),
                            ("issued_at", TS))

def with_column(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more column (``StructType.add`` mutates)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type, True)])


# Canonical record after parsing a feed, before validation.
CANONICAL_RECORD = _schema(("source_id", T.StringType()), ("name", T.StringType()),
                           ("price", T.DoubleType()), ("currency", T.StringType()),
                           ("category", T.StringType()), ("in_stock", T.BooleanType()),
                           ("description", T.StringType()), ("image_url", T.StringType()),
                           ("attributes", T.StringType()))

# The six stored tables of the lake, by name.
STORED = {
    "competitors": COMPETITORS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "price_history": PRICE_HISTORY,
    "price_alerts": PRICE_ALERTS,
    "scrape_runs": SCRAPE_RUNS,
}

# Landed inputs, by name.
LANDED = {
    "feed_payloads": FEED_PAYLOADS,
    "scraped_records": SCRAPED_RECORDS,
    "attribute_patches": ATTRIBUTE_PATCHES,
}

ALL = {**STORED, **LANDED}
