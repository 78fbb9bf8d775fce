"""How price cuts end."""

from datetime import datetime
from decimal import Decimal

import pytest

from pricelake.operators import promotions
from pricelake.plans import jobs
from tests.helpers import compare_with_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("slice_rows", [4_000_000, 7])
def test_recoveries_equal_sql(spark, folder, slice_rows, request):
    root = request.getfixturevalue(folder)
    compare_with_sql(promotions.price_cut_recovery(jobs._ph(spark, root), slice_rows), promotions.PRICE_CUT_RECOVERY_SQL, root)


@pytest.mark.parametrize("slice_rows", [100, 2])
def test_each_cut_has_its_own_recovery(spark, slice_rows):
    prices = [100, 80, 80, 60, 70, 80, 50, 99, 100, 20]
    rows = [(i, 1, 1, Decimal(p), datetime(2024, 1, i + 1)) for i, p in enumerate(prices)]
    history = spark.createDataFrame(rows, "id long, product_id long, competitor_id long, price decimal(10,2), scraped_at timestamp_ntz")
    got = {r.observation_id: (r.old_price, r.recovered_at and r.recovered_at.day - 1, r.lowest_price)
           for r in promotions.price_cut_recovery(history, slice_rows).collect()}
    assert got == {1: (100, 8, 50), 3: (80, 5, 60), 6: (80, 7, 50), 9: (100, None, 20)}


def test_no_history_has_no_cuts(spark, sf001):
    assert promotions.price_cut_recovery(jobs._ph(spark, sf001).where("false")).count() == 0
