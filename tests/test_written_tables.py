"""What price and catalog loads leave in the written tables."""

import os

import pytest
from pyspark.sql import functions as F
from pricelake.operators import attributes as X
from pricelake.plans import jobs, load
from pricelake.plans.lake import Lake


@pytest.fixture
def lake(spark, sf001, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), base=sf001)


def _price_rows(df):
    return df.select("id", "product_id", "competitor_id", "price", "currency", "in_stock", "scraped_at")


def test_append_writes_every_returned_row_once(spark, sf001, lake):
    batch = jobs._batch(spark, sf001)
    before = lake.read("price_history").count()
    returned = jobs.append_new_prices(lake, batch, 4_000_000).count()
    assert returned > 0 and lake.read("price_history").count() == before + returned
    assert jobs.append_new_prices(lake, batch, 4_000_000).count() == 0


def test_upsert_rewrites_stored_rows_and_keeps_the_others(spark, sf001, lake):
    batch = jobs._batch(spark, sf001)
    jobs.append_new_prices(lake, batch, 4_000_000)
    before = {r.id: r for r in _price_rows(lake.read("price_history")).collect()}
    dearer = batch.withColumn("price", (F.col("price") + 1).cast("decimal(10,2)"))
    rows = jobs.upsert_batch_prices(lake, dearer, 4_000_000).collect()
    after = {r.id: r for r in _price_rows(lake.read("price_history")).collect()}
    assert all(r.existed for r in rows) and after.keys() == before.keys()
    changed = [i for i in after if after[i] != before[i]]
    assert len(changed) >= len(rows) * 0.9
    assert all(after[i].currency == before[i].currency for i in changed)


def test_upsert_rewrites_only_the_touched_dates(spark, sf001, lake):
    batch = jobs._batch(spark, sf001)
    dates = {str(r[0]) for r in batch.select(F.to_date("scraped_at").alias("d")).distinct().orderBy("d").limit(2).collect()}
    batch = batch.where(F.to_date("scraped_at").cast("string").isin(*dates)).cache()
    jobs.upsert_batch_prices(lake, batch, 4_000_000)
    folder = lake._own_folder("price_history")[0]

    def files():
        return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}

    before, total = files(), lake.read("price_history").count()
    rows = jobs.upsert_batch_prices(lake, batch.withColumn("price", F.lit("123456.78").cast("decimal(10,2)")), 4_000_000)
    assert dates and {f.split("scrape_date=")[1][:10] for f in before ^ files()} == dates
    # Any reader sees the new prices, not just the lake.
    assert spark.read.parquet(folder).where("price = 123456.78").count() == rows.count() > 0
    assert lake.read("price_history").count() == total
    tail = lake.read("series_tail") if lake.has_snapshot("series_tail") else None
    assert tail is None or tail.count()


def test_untouched_products_keep_their_ids(spark, sf001, lake):
    batch = jobs._batch(spark, sf001)
    before = lake.read("products").join(batch.select("sku"), "sku", "left_anti")
    products, _ = load.register_series(lake, batch, 4_000_000)
    assert before.select(*products.columns).exceptAll(products).count() == 0
    assert products.join(batch.select("sku").distinct(), "sku").where("category_id is null").count() == lake.read(
        "products").join(batch.select("sku").distinct(), "sku").where("category_id is null").count()


def test_search_has_no_node_limit(spark):
    rows = spark.range(20).select("id", F.lit("n").alias("name"), F.concat(
        F.lit("["), F.array_join(F.array_repeat(F.lit('"x"'), 60_000), ","), F.lit(',{"b":"Apple"}]')).alias("attributes"))
    assert {r.path_to_apple for r in X.json_search(rows).collect()} == {"$[60000].b"}


def test_numbers_keep_their_value(spark):
    rows = [(1, '{"n": 9007199254740993, "rating_score": 4.94999999999999}'), (2, '{"n": 9007199254740992, "rating_score": "4.5\\n"}')]
    products = spark.createDataFrame([(i, f"S{i}", "x", a) for i, a in rows], "id long, sku string, name string, attributes string")
    assert {r.id for r in X.json_contains(products, "$.n", "9007199254740993").collect()} == {1}
    ratings = {r.id: r for r in X.json_flatten_typed(products).collect()}
    assert [float(v) if v is not None else None for v in (ratings[1].rating_score, ratings[2].rating_score)] == [4.9, None]
