"""Small hand-built scenarios: alert thresholds, stock flips, merge variants.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
import json
import tempfile

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import history as H
from pricelake.operators import merge as M
from pricelake.plans import load as L
from pricelake.plans.lake import Lake

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _history(spark, steps):
    """steps: list of (product, competitor, minutes, price, in_stock)."""
    rows = [(i + 1, p, c, None if price is None else Decimal(str(price)), "USD", stock,
             T0 + dt.timedelta(minutes=m)) for i, (p, c, m, price, stock) in enumerate(steps)]
    return spark.createDataFrame(rows, schemas.PRICE_HISTORY)


def _alerts(df):
    return sorted((r.observation_id, r.alert_type, str(r.pct_change)) for r in H.generate_alerts(df).collect())


def test_thresholds_are_inclusive_after_rounding(spark):
    df = _history(spark, [
        (1, 1, 0, 100, True), (1, 1, 1, 95, True),        # -5.00 -> drop
        (2, 1, 0, 100, True), (2, 1, 1, 95.01, True),     # -4.99 -> nothing
        (3, 1, 0, 100, True), (3, 1, 1, 110, True),       # +10.00 -> increase
        (4, 1, 0, 1000, True), (4, 1, 1, 950.04, True),   # -4.996 rounds to -5.00 -> drop
        (5, 1, 0, 0, True), (5, 1, 1, 5, True),           # from zero -> nothing
        (6, 1, 0, 100, True), (6, 1, 1, 98, True),        # -2 -> nothing
    ])
    assert _alerts(df) == [(2, "price_drop", "-5.00"), (6, "price_increase", "10.00"),
                           (8, "price_drop", "-5.00")]


def test_stock_flips_and_double_alerts(spark):
    df = _history(spark, [
        (1, 1, 0, 100, True), (1, 1, 1, 100, False), (1, 1, 2, 100, None), (1, 1, 3, 100, False),
        (2, 1, 0, 100, True), (2, 1, 1, 80, False),
        (3, 1, 0, 50, False), (3, 1, 1, 50, False),
    ])
    got = _alerts(df)
    assert got == [(2, "out_of_stock", "0.00"), (3, "back_in_stock", "0.00"), (4, "out_of_stock", "0.00"),
                   (6, "out_of_stock", "0.00"), (6, "price_drop", "-20.00")]


def test_first_sighting_and_ties(spark):
    # Two rows at one timestamp: the lower id comes first in the series.
    rows = [(7, 1, 1, Decimal("10.00"), "USD", True, T0),
            (3, 1, 1, Decimal("20.00"), "USD", True, T0)]
    df = spark.createDataFrame(rows, schemas.PRICE_HISTORY)
    assert _alerts(df) == [(7, "price_drop", "-50.00")]
    assert _alerts(_history(spark, [(1, 1, 0, 10, False)])) == []


def _batch(spark, rows):
    """rows: (batch_id, seq, source, minutes, source_id, name, price, attributes)."""
    data = [(b, s, src, T0 + dt.timedelta(minutes=m), sid, name, price, None, "gadgets", True, None, None, attrs)
            for b, s, src, m, sid, name, price, attrs in rows]
    return spark.createDataFrame(data, schemas.SCRAPED_RECORDS)


def _empty(spark, name):
    return spark.createDataFrame([], schemas.ALL[name])


def test_shallow_and_deep_catalog_merges(spark):
    from pricelake.sources import records as Rec
    batch = Rec.transform_records(_batch(spark, [
        (1, 1, "Acme", 0, "9", "Widget", 5.0, '{"brand": "A", "d": {"x": 1}}'),
        (2, 1, "Acme", 5, "9", "Widget 2", 6.0, '{"color": "red", "d": {"y": 2}}'),
    ]))
    empty = [_empty(spark, n) for n in ("products", "categories", "competitors")]
    shallow = M.upsert_catalog(*empty, batch, "shallow").collect()[0]
    deep = M.upsert_catalog(*empty, batch, "patch").collect()[0]
    assert shallow.sku == "ACM-9" and shallow.name == "Widget 2"
    assert json.loads(shallow.attributes) == {"brand": "A", "color": "red", "d": {"y": 2}}
    assert json.loads(deep.attributes) == {"brand": "A", "color": "red", "d": {"x": 1, "y": 2}}
    assert shallow.first_seen_at == T0 and shallow.updated_at == T0 + dt.timedelta(minutes=5)


def test_first_wins_and_last_wins(spark):
    from pricelake.sources import records as Rec
    batch = Rec.transform_records(_batch(spark, [
        (1, 1, "Acme", 0, "9", "Widget", 5.0, None),
        (1, 2, "Acme", 0, "9", "Widget", 7.0, None),
    ]))
    products = spark.createDataFrame([(1, "ACM-9", "Widget", None, None, None, T0, T0)], schemas.PRODUCTS)
    competitors = spark.createDataFrame([(1, "Acme", None, T0)], schemas.COMPETITORS)
    history = _empty(spark, "price_history")
    first = M.append_prices(history, products, competitors, batch).collect()
    last = M.upsert_prices(history, products, competitors, batch).collect()
    assert [str(r.price) for r in first] == ["5.00"] and [str(r.price) for r in last] == ["7.00"]
    assert last[0].existed is False


def test_load_twice_and_price_drop(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="pricelake-scenario-"))
    first = _batch(spark, [(1, 1, "Acme", 0, "1", "Kettle", 100.0, None),
                           (1, 2, "Acme", 0, "2", "Toaster", 30.0, None)])
    stats = L.per_source(L.load_records(lake, first, 10)).collect()[0]
    assert (stats.products_loaded, stats.prices_recorded, stats.alerts_generated, stats.errors) == (2, 2, 0, 0)
    again = L.per_source(L.load_records(lake, first, 10)).collect()[0]
    assert (again.prices_recorded, again.alerts_generated) == (0, 0)
    later = _batch(spark, [(2, 1, "Acme", 60, "1", "Kettle", 80.0, None)])
    result = L.load_records(lake, later, 10)
    assert [(r.alert_type, str(r.pct_change)) for r in result.alerts.collect()] == [("price_drop", "-20.00")]
    assert lake.read("competitors").where(F.col("name") == "Acme").count() == 1
    assert lake.read("products").count() == 2


def test_register_twice(spark):
    existing = spark.createDataFrame([(5, "Acme", "https://acme.example", T0)], schemas.COMPETITORS)
    names = spark.createDataFrame([("Acme", T0), ("Bolt", T0)], "name string, first_seen timestamp_ntz")
    once = M.ensure_competitors(existing, names)
    twice = M.ensure_competitors(once.drop("is_new"), names)
    rows = {r.name: r for r in twice.collect()}
    assert rows["Acme"].id == 5 and rows["Acme"].base_url == "https://acme.example"
    assert {r.name: r.id for r in once.collect()} == {n: r.id for n, r in rows.items()}
    assert not any(r.is_new for r in rows.values())
