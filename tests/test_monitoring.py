"""Implausible prices, assortments by month and the structure of feeds."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from pricelake import session
from pricelake.operators import monitoring
from pricelake.plans import jobs
from tests.helpers import compare_with_sql

HISTORY = "id long, product_id long, competitor_id long, price decimal(10,2), scraped_at timestamp_ntz"


def _history(spark, rows):
    return spark.createDataFrame([(n, p, c, Decimal(str(price)), datetime.fromisoformat(at))
                                  for n, (p, c, price, at) in enumerate(rows)], HISTORY)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_equal_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    compare_with_sql(jobs.quarantine_price_errors(spark, root), monitoring.SUSPECT_PRICES_SQL, root)
    compare_with_sql(jobs.assortment_changes(spark, root), monitoring.ASSORTMENT_CHANGES_SQL, root)


def test_sliced_series_have_the_same_suspects(spark, sf001):
    history = jobs._ph(spark, sf001)
    compare_with_sql(monitoring.suspect_prices(history, slice_rows=7), monitoring.SUSPECT_PRICES_SQL, sf001)


def test_slips_are_suspect_but_lasting_changes_are_not(spark):
    prices = [10, 10, 1, 10, 30, 30.01, 10, 10, 10, 10, 90, 90, 90, 90, 90]
    rows = [(1, 1, p, f"2024-01-{i + 1:02}") for i, p in enumerate(prices)] + [(2, 1, 5, "2024-01-01"), (2, 1, 500, "2024-01-02")]
    got = {r.id: r.usual_price for r in monitoring.suspect_prices(_history(spark, rows)).collect()}
    assert got == {2: 10, 5: 10}


def test_products_leave_and_return(spark):
    rows = [(1, 1, 5, "2024-01-03"), (1, 1, 5, "2024-01-04"), (2, 1, 5, "2024-01-31"), (2, 1, 5, "2024-02-01"),
            (1, 1, 5, "2024-04-30"), (3, 1, 5, "2024-04-01"), (1, 2, 5, "2024-02-01")]
    got = sorted((r[0], r[1].month, *r[2:]) for r in monitoring.assortment_changes(_history(spark, rows)).collect())
    assert got == [(1, 1, 2, 2, 0, 0), (1, 2, 1, 0, 0, 1), (1, 3, 0, 0, 0, 1), (1, 4, 2, 1, 1, 0), (2, 2, 1, 1, 0, 0)]


def test_fields_of_every_source(spark):
    session.json_settings(spark)
    flat = [{"id": 1, "price": 2.5, "a b": {"c": None, "d": {}}}, {"id": "1", "price": 10.25, "tags": [{"x": 1}]}, 7, None]
    days = [datetime(2024, 1, d) for d in (1, 2, 3)]
    payloads = spark.createDataFrame(
        [(1, "A", "flat", days[1], 200, json.dumps(flat)), (1, "A", "flat", days[1], 200, json.dumps(flat)),
         (2, "A", "flat", days[0], 200, '[{"id": 3}]'), (3, None, "rich", days[2], 200, '{"products": [{"ok": true}]}'),
         (4, "A", "seed", days[2], 200, '{"A": [{"name": "n"}]}'), (5, "A", "flat", days[2], 500, None)],
        "payload_id long, source string, feed string, fetched_at timestamp_ntz, status_code int, body string")
    got = {(r.source, r.feed, r.field, r.json_type): (r["items"], r.first_seen_at.day, r.last_seen_at.day)
           for r in monitoring.feed_structure(payloads).collect()}
    a = {("id", "number"): (2, 1, 2), ("id", "string"): (1, 2, 2), ("price", "number"): (2, 2, 2), ("a b", "object"): (1, 2, 2),
         ("a b.c", "null"): (1, 2, 2), ("a b.d", "object"): (1, 2, 2), ("tags", "array"): (1, 2, 2)}
    assert got == {("A", "flat", *k): v for k, v in a.items()} | {(None, "rich", "ok", "boolean"): (1, 3, 3)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_structure_equals_that_of_every_single_item(spark, folder, request):
    root = request.getfixturevalue(folder)
    items = [(r.source, r.feed, json.loads(r.item)) for r in jobs.scan_feed_payloads(spark, root).collect()]
    expected = Counter((source, feed, *field) for source, feed, item in items if isinstance(item, dict)
                       for field in monitoring.fields_of(item))
    got = {(r.source, r.feed, r.field, r.json_type): r["items"] for r in jobs.feed_structure_drift(spark, root).collect()}
    assert got == expected and got
