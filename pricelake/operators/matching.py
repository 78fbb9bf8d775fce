"""The same article across competitors' catalogs, and how its offers compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import columns as C
from pricelake.functions import jsonpath as J
from pricelake.operators import history as H
from pricelake.operators.components import components


def _comparable(text: Column) -> Column:
    """Text without differences in case and white space; null when blank."""
    clean = F.lower(C.normalize_name(text))
    return F.when(clean != "", clean)


def _scalar(path: str) -> Column:
    value = J.at(F.col("_doc"), path)
    return F.when(~J.kind(value).isin("OBJECT", "ARRAY"), _comparable(J.text(value)))


def article_keys(products: DataFrame) -> DataFrame:
    """(product_id, key): what each product can be matched by, its barcode and
    its brand together with its name."""
    parsed = products.select("id", _comparable(F.col("name")).alias("_name"), J.parse("attributes").alias("_doc")).select(
        "id", "_name", _scalar("$.barcode").alias("_barcode"), _scalar("$.brand").alias("_brand"))
    # Hashes of 128 bits stand for the keys, so long names aren't shuffled.
    named = F.when(F.col("_name").isNotNull() & F.col("_brand").isNotNull(), F.md5(F.to_json(F.array("_brand", "_name"))))
    keys = F.array_compact(F.array(F.md5(F.to_json(F.array("_barcode"))), named))
    keys = F.when(F.col("_barcode").isNull(), F.array_compact(F.array(named))).otherwise(keys)
    return parsed.select(F.col("id").alias("product_id"), F.explode(keys).alias("key"))


def match_products(products: DataFrame) -> DataFrame:
    """Group products that are the same article, whichever competitor sells them.

    Products with the same barcode, or the same brand and name, are linked, and
    products linked through others are one group. Case and extra white space
    don't count; accents do. Missing and blank values link nothing.

    Each key links its products to the lowest of them, not all to one another,
    so the links grow with the catalog even if a third of it shares a key.
    """
    keys = article_keys(products)
    least = keys.groupBy("key").agg(F.min("product_id").alias("b"), F.count("*").alias("_n")).where("_n > 1")
    groups = components(keys.join(least, "key").select(F.col("product_id").alias("a"), "b"))
    matched = products.select(F.col("id").alias("product_id"), "source_competitor_id").join(
        groups.withColumnRenamed("id", "product_id"), "product_id", "left").select(
        "product_id", F.coalesce("component_id", "product_id").alias("match_id"), "source_competitor_id")
    sizes = matched.groupBy("match_id").agg(
        F.count("*").alias("group_size"), F.count_distinct("source_competitor_id").alias("source_count"))
    return matched.join(sizes, "match_id").select("product_id", "match_id", "group_size", "source_count")


MATCH_PRODUCTS_SQL = r"""
WITH RECURSIVE v AS (
  SELECT id, source_competitor_id AS source, trim(regexp_replace(lower(name), '[\s\x{00A0}]+', ' ', 'g')) AS name,
         CASE WHEN json_valid(attributes) THEN attributes::JSON END AS doc FROM products),
t AS (
  SELECT id, source, name,
         CASE WHEN json_type(doc, '$.barcode') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN doc->>'$.barcode' END AS barcode,
         CASE WHEN json_type(doc, '$.brand') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN doc->>'$.brand' END AS brand FROM v),
c AS (
  SELECT id, source, name, trim(regexp_replace(lower(barcode), '\s+', ' ', 'g')) AS barcode,
         trim(regexp_replace(lower(brand), '\s+', ' ', 'g')) AS brand FROM t),
k AS (
  SELECT id, 'b' || barcode AS key FROM c WHERE barcode <> ''
  UNION ALL SELECT id, 'n' || brand || chr(1) || name FROM c WHERE brand <> '' AND name <> ''),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b USING (key)),
r AS (SELECT id AS a, id AS b FROM c UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
m AS (SELECT a AS product_id, min(b) AS match_id FROM r GROUP BY a),
s AS (SELECT match_id, count(*) AS group_size, count(DISTINCT source) AS source_count FROM m JOIN c ON id = product_id GROUP BY match_id)
SELECT product_id, match_id, group_size, source_count FROM m JOIN s USING (match_id)
"""


def rival_price_gap(matches: DataFrame, history: DataFrame) -> DataFrame:
    """How each current offer stands against the cheapest rival offer for its article.

    ``matches`` comes from ``match_products``. Rivals are other competitors that
    sell the product or a matched one. Offers without rivals are left out.

    An article is summed up by each competitor's lowest price, of which the two
    lowest tell every offer its cheapest rival. Offers never meet one another.
    """
    offers = H.latest_prices(history).select("product_id", "competitor_id", "price").join(
        matches.select("product_id", "match_id"), "product_id")
    lowest = offers.groupBy("match_id", "competitor_id").agg(F.min("price").alias("price"))
    # At most one entry per competitor.
    ranked = F.sort_array(F.collect_list(F.struct("price", "competitor_id")))
    articles = lowest.groupBy("match_id").agg(ranked.alias("_r")).where(F.size("_r") > 1).select(
        "match_id", (F.size("_r") - 1).cast("long").alias("rival_count"), F.col("_r")[0].alias("_first"), F.col("_r")[1].alias("_second"))
    rival = F.when(F.col("_first.competitor_id") == F.col("competitor_id"), F.col("_second.price")).otherwise(F.col("_first.price"))
    return offers.join(articles, "match_id").select(
        "product_id", "competitor_id", "match_id", "price", "rival_count", rival.alias("cheapest_rival_price"),
        (F.col("price") - rival).cast("decimal(11,2)").alias("price_gap"))


RIVAL_PRICE_GAP_SQL = """
WITH m AS (""" + MATCH_PRODUCTS_SQL + """),
o AS (SELECT product_id, competitor_id, match_id, price FROM (""" + H.LATEST_PRICES_SQL + """) JOIN m USING (product_id))
SELECT o.product_id, o.competitor_id, o.match_id, o.price, count(DISTINCT r.competitor_id) AS rival_count,
       min(r.price) AS cheapest_rival_price, o.price - min(r.price) AS price_gap
FROM o JOIN o r ON r.match_id = o.match_id AND r.competitor_id <> o.competitor_id GROUP BY 1, 2, 3, 4
"""
