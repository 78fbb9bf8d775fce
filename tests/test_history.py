"""Series operators against DuckDB, with and without hot-series slicing.

A tiny slice size forces every series through the sliced path, so the
borrowed-context logic is checked against a plain whole-series window.
"""

import pytest

from pricelake.operators import history as H
from pricelake.sources.tables import read_table
from tests.helpers import compare_with_sql

SLICES = [4_000_000, 7]


@pytest.fixture(params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _ph(spark, root):
    return read_table(spark, root, "price_history")


@pytest.mark.parametrize("slice_rows", SLICES)
def test_price_changes(spark, root, slice_rows):
    compare_with_sql(H.price_changes(_ph(spark, root), slice_rows), H.PRICE_CHANGES_SQL, root)


@pytest.mark.parametrize("slice_rows", SLICES)
def test_next_price(spark, root, slice_rows):
    compare_with_sql(H.next_price(_ph(spark, root), slice_rows), H.NEXT_PRICE_SQL, root)


@pytest.mark.parametrize("slice_rows", SLICES)
def test_rolling(spark, root, slice_rows):
    ph = _ph(spark, root)
    compare_with_sql(H.rolling_avg(ph, 7, "rolling_7d_avg", slice_rows), H.ROLLING_AVG_7_SQL, root)
    compare_with_sql(H.rolling_avg(ph, 30, "rolling_30d_avg", slice_rows), H.ROLLING_AVG_30_SQL, root)


@pytest.mark.parametrize("slice_rows", SLICES)
def test_alerts(spark, root, slice_rows):
    ph = _ph(spark, root)
    compare_with_sql(H.generate_alerts(ph, slice_rows), H.GENERATE_ALERTS_SQL, root)
    compare_with_sql(H.price_change(ph, slice_rows), H.PRICE_CHANGE_SQL, root)
    compare_with_sql(H.stock_change(ph, slice_rows), H.STOCK_CHANGE_SQL, root)


@pytest.mark.parametrize("slice_rows", SLICES)
def test_spells(spark, root, slice_rows):
    compare_with_sql(H.out_of_stock_spells(_ph(spark, root), slice_rows), H.OUT_OF_STOCK_SPELLS_SQL, root)


def test_simple(spark, root):
    ph = _ph(spark, root)
    compare_with_sql(H.latest_prices(ph), H.LATEST_PRICES_SQL, root)
    compare_with_sql(H.calendar_keys(ph), H.CALENDAR_KEYS_SQL, root)
    compare_with_sql(H.top_price_drops(ph, 10, 7), H.TOP_PRICE_DROPS_SQL, root, ordered=True)
    compare_with_sql(H.dedupe_price_history(ph), H.DEDUPE_PRICE_HISTORY_SQL, root)


@pytest.mark.parametrize("slice_rows", SLICES)
def test_weekly_alert_counts(spark, root, slice_rows):
    compare_with_sql(H.weekly_alert_counts(_ph(spark, root), slice_rows), H.WEEKLY_ALERT_COUNTS_SQL, root)
