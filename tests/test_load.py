"""Load jobs: counts, replay safety and split loads, on a fresh lake per test."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelake.operators import history as H
from pricelake.plans import load as L
from pricelake.plans.lake import Lake
from pricelake.sources import records as Rec
from pricelake.sources.tables import read_table


@pytest.fixture
def lake(spark, sf001):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return Lake(spark, tempfile.mkdtemp(prefix="pricelake-lake-"), base=sf001)


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_load_then_replay(spark, lake, sf001):
    records = read_table(spark, sf001, "scraped_records")
    before = lake.read("price_history").count()
    first = _rows(L.per_source(L.load_records(lake, records, 50)), ["source"])
    stored = sum(r["prices_recorded"] for r in first.values())
    assert lake.read("price_history").count() == before + stored
    assert stored > 0
    # Every stored row is a new key, and the history keeps one row per key it added.
    hist = lake.read("price_history")
    assert hist.groupBy("product_id", "competitor_id", "scraped_at").count().where("count > 1").count() == \
        read_table(spark, sf001, "price_history").groupBy("product_id", "competitor_id", "scraped_at") \
        .count().where("count > 1").count()
    again = _rows(L.per_source(L.load_records(lake, records, 50)), ["source"])
    assert all(r["prices_recorded"] == 0 and r["alerts_generated"] == 0 for r in again.values())
    assert {k: r["products_loaded"] for k, r in again.items()} == {k: r["products_loaded"] for k, r in first.items()}
    assert lake.read("price_history").count() == before + stored


def test_alerts_match_backfill(spark, lake, sf001):
    """Alerts raised while loading equal the backfill over the final history,
    restricted to the rows the load stored."""
    records = read_table(spark, sf001, "scraped_records")
    result = L.load_records(lake, records, 50)
    new_ids = {r.id for r in result.stored.select("id").collect()}
    loaded = {(r.observation_id, r.alert_type) for r in result.alerts.collect()}
    backfill = {(r.observation_id, r.alert_type) for r in H.generate_alerts(lake.read("price_history")).collect()
                if r.observation_id in new_ids}
    assert loaded == backfill


def test_two_halves_equal_one_load(spark, sf001):
    records = read_table(spark, sf001, "scraped_records")
    stamps = sorted(r.scraped_at for r in records.select("scraped_at").distinct().collect())
    cut = stamps[len(stamps) // 2]
    one = Lake(spark, tempfile.mkdtemp(prefix="pricelake-one-"), base=sf001)
    two = Lake(spark, tempfile.mkdtemp(prefix="pricelake-two-"), base=sf001)
    L.load_records(one, records, 50)
    L.load_records(two, records.where(F.col("scraped_at") < cut), 50)
    L.load_records(two, records.where(F.col("scraped_at") >= cut), 50)

    def history(lake):
        return {(r.product_id, r.competitor_id, r.scraped_at): (r.price, r.in_stock)
                for r in lake.read("price_history").collect()}

    def alerts(lake):
        return sorted(str((r.product_id, r.competitor_id, r.created_at, r.alert_type, r.pct_change))
                      for r in lake.read("price_alerts").collect())

    def catalog(lake):
        return {r.sku: (r.id, r.name, r.category_id, r.source_competitor_id, r.first_seen_at, r.updated_at)
                for r in lake.read("products").collect()}

    assert history(one) == history(two)
    assert alerts(one) == alerts(two)
    assert catalog(one) == catalog(two)


def test_ingest_feeds_rerun(spark, lake, sf001):
    payloads = read_table(spark, sf001, "feed_payloads")
    first = _rows(L.ingest_feeds(lake, payloads, 50), ["source"])
    assert sum(r["payloads"] for r in first.values()) == payloads.select("payload_id").where(
        "feed <> 'seed' OR feed IS NULL").distinct().count()
    runs = lake.read("scrape_runs")
    assert runs.count() == read_table(spark, sf001, "scrape_runs").count() + sum(r["payloads"] for r in first.values())
    assert runs.where("status = 'running'").count() == read_table(spark, sf001, "scrape_runs") \
        .where("status = 'running'").count()
    again = _rows(L.ingest_feeds(lake, payloads, 50), ["source"])
    for k, r in again.items():
        assert r["prices_recorded"] == 0 and r["alerts_generated"] == 0
        assert (r["failed_runs"], r["errors"], r["payloads"]) == \
            (first[k]["failed_runs"], first[k]["errors"], first[k]["payloads"])


def test_ingest_seed(spark, lake, sf001):
    payloads = read_table(spark, sf001, "feed_payloads")
    row = L.ingest_seed(lake, payloads, 50).collect()[0]
    seeds = payloads.where("feed = 'seed'").select("payload_id").distinct().count()
    assert row.documents == seeds
    assert row.total_products + row.total_skipped >= row.total_prices
    assert lake.read("scrape_runs").count() == read_table(spark, sf001, "scrape_runs").count()


def test_late_half_is_judged_against_final_history(spark, sf001):
    """Loading the later half first makes every row of the second load late
    for its series; its alerts must still match the backfill for those rows."""
    records = read_table(spark, sf001, "scraped_records")
    stamps = sorted(r.scraped_at for r in records.select("scraped_at").distinct().collect())
    cut = stamps[len(stamps) // 2]
    lake = Lake(spark, tempfile.mkdtemp(prefix="pricelake-late-"), base=sf001)
    L.load_records(lake, records.where(F.col("scraped_at") >= cut), 50)
    late = L.load_records(lake, records.where(F.col("scraped_at") < cut), 50)
    new_ids = {r.id for r in late.stored.select("id").collect()}
    assert new_ids
    loaded = {(r.observation_id, r.alert_type, str(r.pct_change)) for r in late.alerts.collect()}
    backfill = {(r.observation_id, r.alert_type, str(r.pct_change))
                for r in H.generate_alerts(lake.read("price_history")).collect() if r.observation_id in new_ids}
    assert loaded == backfill
    tail = {(r.product_id, r.competitor_id): (r.scraped_at, r.id) for r in lake.read("series_tail").collect()}
    newest = {(r.product_id, r.competitor_id): (r.scraped_at, r.id)
              for r in H.latest_prices(lake.read("price_history")).join(
                  lake.read("price_history").select("product_id", "competitor_id", "scraped_at", "id"),
                  ["product_id", "competitor_id", "scraped_at"]).groupBy("product_id", "competitor_id")
              .agg(F.max("scraped_at").alias("scraped_at"), F.max("id").alias("id")).collect()}
    assert {k: v[0] for k, v in tail.items()} == {k: v[0] for k, v in newest.items()}


def test_records_are_written_once(spark):
    """A load of two records made up for the test, one of them without a name."""
    lake = Lake(spark, tempfile.mkdtemp(prefix="pricelake-lake-"))
    at = dt.datetime(2025, 1, 2)
    rows = [(1, 1, "Shop", at, "a", "Lamp", 2.5, '{"x": 1, "y": [2]}'), (1, 2, "Shop", at, "b", " ", 2.5, '{"x": 3}')]
    records = spark.createDataFrame(rows, "batch_id long, seq long, source string, scraped_at timestamp_ntz, source_id string, "
                                          "name string, price double, attributes string")
    for c in set(Rec.CONFORMED_COLUMNS) - set(records.columns):
        records = records.withColumn(c, F.lit(None).cast("boolean" if c == "in_stock" else "string"))
    result = L.load_records(lake, records, 50)
    assert [(r.seq, r.name, r.attributes_json) for r in result.valid.collect()] == [(1, "Lamp", '{"x":1,"y":[2]}')]
    assert [(r.seq, r.reject_reason) for r in result.invalid.collect()] == [(2, "blank_name")]
    assert [r.attributes for r in lake.read("products").collect()] == ['{"x":1,"y":[2]}']
    staged = glob.glob(os.path.join(lake.path, "_staging", "*", "*"))
    whole = [p for p in staged if {"attributes", "attributes_json"} & set(spark.read.parquet(p).columns)]
    assert len(whole) == 1


def test_raw_texts_are_not_shuffled(spark):
    """Copies of a record count once; records that differ in a dropped text only count each."""
    texts = ["long text", "long text", "other text"]
    rows = [(1, 1, "Shop", dt.datetime(2024, 1, 1), "7", "Lamp", 2.5, "USD", "home", True, text, "u", "{}") for text in texts]
    records = spark.createDataFrame(rows, "batch_id long, seq long, source string, scraped_at timestamp_ntz, source_id string, "
                                    "name string, price double, currency string, category string, in_stock boolean, "
                                    "description string, image_url string, attributes string")
    judged = L.distinct_judged(records)
    assert judged.count() == 2
    exchange = judged._jdf.queryExecution().executedPlan().toString().split("Exchange")[1].splitlines()[0]
    assert "_raw" in exchange and "image_url" not in exchange
