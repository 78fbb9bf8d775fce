"""Matched articles, rival offers, price levels and reactions to price cuts."""

import json
import math

import pytest

from pricelake.operators import matching, trends
from pricelake.plans import jobs
from tests.helpers import compare_with_sql

HISTORY = "id long, product_id long, competitor_id long, price decimal(10,2), currency string, in_stock boolean, scraped_at timestamp_ntz"


def _products(spark, rows):
    return spark.createDataFrame([(i, name, json.dumps(doc) if isinstance(doc, dict) else doc, source) for i, name, doc, source in rows],
                                 "id long, name string, attributes string, source_competitor_id long")


def _history(spark, rows):
    from datetime import datetime
    from decimal import Decimal
    return spark.createDataFrame([(n, p, c, Decimal(str(price)), "USD", True, datetime.fromisoformat(at))
                                  for n, (p, c, price, at) in enumerate(rows)], HISTORY)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_equal_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    compare_with_sql(jobs.match_products(spark, root), matching.MATCH_PRODUCTS_SQL, root)
    compare_with_sql(jobs.rival_price_gap(spark, root), matching.RIVAL_PRICE_GAP_SQL, root)
    compare_with_sql(jobs.category_price_index(spark, root), trends.CATEGORY_PRICE_INDEX_SQL, root)
    compare_with_sql(jobs.price_followers(spark, root), trends.PRICE_FOLLOWERS_SQL, root)


def test_links_reach_through_a_chain_and_a_common_key(spark):
    # 0-1 share a barcode, 1-2 a name, 2-3 a barcode, and so on.
    chain = [(i, f"Item {(i + 1) // 2}", {"brand": "Acme", "barcode": f"B{i // 2}"}, i % 3) for i in range(20)]
    common = [(100 + i, f"Other {i}", {"barcode": " 0000 "}, 7) for i in range(500)]
    alone = [(900, "Item 1", {"brand": ["Acme"], "barcode": {}}, None), (901, "Item 1", None, 1), (902, "Item 1", "{bad", 1),
             (903, " ", {"brand": "Acme", "barcode": " "}, 1), (904, " ", {"brand": "Acme", "barcode": None}, 1),
             (905, "b0", {"brand": "x", "barcode": 17}, 1), (906, "é", {"brand": "x", "barcode": "17"}, 2), (907, "e", {"brand": "x"}, 2)]
    got = {r.product_id: tuple(r)[1:] for r in matching.match_products(_products(spark, chain + common + alone)).collect()}
    assert len(got) == 528
    assert all(got[i] == (0, 20, 3) for i in range(20)) and all(got[100 + i] == (100, 500, 1) for i in range(500))
    assert got[900] == (900, 1, 0) and all(got[i] == (i, 1, 1) for i in (901, 902, 903, 904, 907))
    assert got[905] == got[906] == (905, 2, 2)


def test_rivals_are_other_competitors(spark):
    matches = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "product_id long, match_id long")
    day = "2024-01-01"
    rows = [(1, 1, 5, day), (2, 1, 4, day), (2, 2, 6, day), (2, 3, 4, day), (3, 1, 9, day), (9, 2, 1, day)]
    got = {(r.product_id, r.competitor_id): (r.rival_count, float(r.cheapest_rival_price), float(r.price_gap))
           for r in matching.rival_price_gap(matches, _history(spark, rows)).collect()}
    assert got == {(1, 1): (2, 4, 1), (2, 1): (2, 4, 0), (2, 2): (2, 4, 2), (2, 3): (2, 4, 0)}


def test_index_follows_matched_series_only(spark):
    products = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "id long, category_id long")
    rows = [(1, 1, 10, "2024-01-05"), (1, 1, 20, "2024-02-05"), (2, 1, 500, "2024-02-06"),  # a dear product joins
            (2, 1, 250, "2024-05-01"), (1, 1, 20, "2024-05-02"), (2, 1, 500, "2024-06-01"), (1, 1, 10, "2024-06-02"),
            (3, 1, 0, "2024-01-01"), (3, 1, 7, "2024-02-01")]
    got = [tuple(r) for r in trends.category_price_index(products, _history(spark, rows)).orderBy("category_id", "month").collect()]
    assert [(c, m.month, n) for c, m, n, _ in got] == [(None, 1, 0), (None, 2, 0), (10, 1, 0), (10, 2, 1), (10, 3, 0), (10, 4, 0),
                                                       (10, 5, 0), (10, 6, 2)]
    assert all(math.isclose(r[3], x) for r, x in zip(got, [100, 100, 100, 200, 200, 200, 200, 200]))


def test_each_cut_has_one_first_answer(spark):
    rows = [(1, 1, 10, "2024-01-01"), (1, 2, 10, "2024-01-01"), (1, 3, 10, "2024-01-01"),
            (1, 1, 8, "2024-01-10 00:00"), (1, 1, 6, "2024-01-10 12:00"),        # the leader cuts twice
            (1, 2, 8, "2024-01-17 00:00"), (1, 2, 6, "2024-01-17 01:00"),        # exactly seven days after the first
            (1, 3, 8, "2024-01-17 01:00")]                                       # at the same time as 2's second cut
    got = {(r.leader_id, r.follower_id): (r.leader_cuts, r.followed_cuts, r.avg_delay_hours)
           for r in trends.price_followers(_history(spark, rows)).collect()}
    assert got == {(1, 2): (2, 2, (168 + 156) / 2), (1, 3): (2, 1, 157), (2, 1): (2, 0, None), (2, 3): (2, 1, 1),
                   (3, 1): (1, 0, None), (3, 2): (1, 0, None)}
