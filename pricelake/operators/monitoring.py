"""Whether scraped data still looks right: implausible prices, feeds that change their structure, assortments that shrink."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators import history as H
from pricelake.operators import series as S
from pricelake.sources import feeds as FD


def suspect_prices(history: DataFrame, factor: Decimal | int = 3, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Observations more than ``factor`` times above or below their usual price.

    The usual price is the median of the observation, the three before it and
    the three after it in its series. So a lasting change of price is not
    suspect, but a slip is. Series of fewer than three observations have none.
    """
    around = S.series_window(H.KEYS, H.ORDER).rowsBetween(-3, 3)
    near = S.own_rows(S.with_context(history, H.KEYS, H.ORDER, 3, 3, slice_rows)
                      .withColumn("_near", F.sort_array(F.collect_list("price").over(around))))
    middle = lambda shift: F.get("_near", F.floor((F.size("_near") - shift) / 2).cast("int"))
    factor = F.lit(Decimal(str(factor)))
    price, twice = F.col("price"), F.col("_twice")  # twice the median, which needs no rounding
    return (near.where(F.size("_near") >= 3).withColumn("_twice", middle(1) + middle(0))
            .where((2 * price * factor < twice) | (2 * price > twice * factor))
            .select("id", *H.KEYS, "scraped_at", "price", (twice * F.lit(Decimal("0.5"))).cast("decimal(11,3)").alias("usual_price")))


SUSPECT_PRICES_SQL = """
WITH w AS (SELECT *, list_sort(list(price) OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id
                                                 ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)) AS near FROM price_history),
m AS (SELECT *, near[(len(near) + 1) // 2] + near[len(near) // 2 + 1] AS twice FROM w WHERE len(near) >= 3)
SELECT id, product_id, competitor_id, scraped_at, price, CAST(twice * 0.5 AS DECIMAL(11,3)) AS usual_price
FROM m WHERE 6 * price < twice OR 2 * price > 3 * twice
"""


def assortment_changes(history: DataFrame) -> DataFrame:
    """Products that each competitor listed, added, returned and dropped, by month.

    A product is listed in the months in which it was observed. Months in which
    nothing was are reported too, between a competitor's first and last one.
    """
    listed = history.select("competitor_id", "product_id", F.trunc("scraped_at", "month").alias("month")).distinct()
    w = Window.partitionBy("competitor_id", "product_id").orderBy("month")  # the months of one product
    before, after, following = F.lag("month").over(w), F.lead("month").over(w), F.add_months("month", 1)
    steps = listed.select("competitor_id", "month", before.alias("before"), after.alias("after"), following.alias("following"))
    zero, one = F.lit(0), F.lit(1)
    here = steps.select("competitor_id", "month", one.alias("listed"), F.when(F.col("before").isNull(), 1).otherwise(0).alias("added"),
                        F.when(F.add_months("before", 1) < F.col("month"), 1).otherwise(0).alias("returned"), zero.alias("dropped"))
    gone = steps.where("after is null or after > following").select("competitor_id", "following", zero, zero, zero, one)
    counts = here.union(gone).groupBy("competitor_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("listed", "added", "returned", "dropped")])
    spine = listed.groupBy("competitor_id").agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        "competitor_id", F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    return spine.join(counts, ["competitor_id", "month"], "left").fillna(0)


ASSORTMENT_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT competitor_id AS c, product_id AS p, CAST(date_trunc('month', scraped_at) AS DATE) AS m FROM price_history),
s AS (SELECT c, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM l GROUP BY c),
f AS (SELECT c, p, min(m) AS first FROM l GROUP BY c, p),
a AS (SELECT l.c, l.m, first, b.m AS before, n.m AS after FROM l JOIN f ON f.c = l.c AND f.p = l.p
      LEFT JOIN l b ON b.c = l.c AND b.p = l.p AND b.m = l.m - INTERVAL 1 MONTH
      LEFT JOIN l n ON n.c = l.c AND n.p = l.p AND n.m = l.m + INTERVAL 1 MONTH)
SELECT s.c AS competitor_id, month, count(*) FILTER (m = month) AS listed, count(*) FILTER (m = month AND first = m) AS added,
       count(*) FILTER (m = month AND first < m AND before IS NULL) AS returned,
       count(*) FILTER (m < month AND after IS NULL) AS dropped
FROM s LEFT JOIN a ON a.c = s.c AND (m = month OR m = month - INTERVAL 1 MONTH) GROUP BY s.c, month
"""


def fields_of(item: dict) -> set[tuple[str, str]]:
    """(path, JSON type) of all members of an object and of the objects in it."""
    kinds = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    found, waiting = set(), [("", item)]
    while waiting:
        prefix, members = waiting.pop()
        for name, value in members.items():
            found.add((prefix + name, kinds.get(type(value), "number")))
            if isinstance(value, dict):
                waiting.append((f"{prefix}{name}.", value))
    return found


def feed_structure(payloads: DataFrame) -> DataFrame:
    """Every field and value type that a source has sent, how often, and from when until when.

    Items of one schema have the same fields, so items are counted by schema
    first and only one example of each is taken apart. What lies inside arrays
    is not looked at.
    """
    items = FD.explode_items(FD.distinct_payloads(payloads).where(~F.col("feed").eqNullSafe("seed")))
    # The precision of a number says nothing about structure.
    schema = F.regexp_replace(F.schema_of_variant("_item"), r"(?<=: )(DECIMAL\(\d+,\d+\)|BIGINT|DOUBLE|FLOAT)(?=[,>])", "NUMBER")
    shapes = items.withColumn("_schema", schema).where(F.col("_schema").startswith("OBJECT")).groupBy("source", "feed", "_schema").agg(
        F.count("*").alias("items"), F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"),
        F.first(F.to_json("_item")).alias("example")).drop("_schema")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *field) for i, text in enumerate(batch["example"]) for field in fields_of(json.loads(text.as_py()))]
            rows, names, kinds = zip(*found) if found else ((), (), ())
            kept = batch.select(["source", "feed", "items", "first_seen_at", "last_seen_at"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(kinds, pa.string())],
                                             [*kept.schema.names, "field", "json_type"])

    fields = shapes.mapInArrow(run, "source string, feed string, items long, first_seen_at timestamp_ntz, "
                                    "last_seen_at timestamp_ntz, field string, json_type string")
    return fields.groupBy("source", "feed", "field", "json_type").agg(
        F.sum("items").alias("items"), F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"))
