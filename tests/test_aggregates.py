"""Aggregates and catalog reports against DuckDB."""

import pytest

from pricelake.operators import aggregates as A
from pricelake.sources.tables import read_table
from tests.helpers import compare_with_sql, duck


@pytest.fixture(params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _t(spark, root, name):
    return read_table(spark, root, name)


def test_history_aggregates(spark, root):
    ph = _t(spark, root, "price_history")
    compare_with_sql(A.daily_avg_price(ph), A.DAILY_AVG_PRICE_SQL, root)
    compare_with_sql(A.weekly_avg_price(ph), A.WEEKLY_AVG_PRICE_SQL, root)
    compare_with_sql(A.price_gap(ph), A.PRICE_GAP_SQL, root)
    compare_with_sql(A.price_histogram(ph), A.PRICE_HISTOGRAM_SQL, root)
    compare_with_sql(A.gap_filled_daily_prices(ph), A.GAP_FILLED_DAILY_PRICES_SQL, root)
    compare_with_sql(A.competitor_price_rank(ph), A.COMPETITOR_PRICE_RANK_SQL, root)


def test_volatility(spark, root):
    ph = _t(spark, root, "price_history")
    actual = A.price_volatility(ph).toPandas()
    expected = duck(root).execute(A.PRICE_VOLATILITY_SQL).fetchdf()
    assert list(actual.product_id) == list(expected.product_id)
    assert list(actual.observation_count) == list(expected.observation_count)
    for a, e in zip(actual.price_volatility, expected.price_volatility):
        assert abs(a - e) <= 1e-6 * max(1.0, abs(e))


def test_catalog(spark, root):
    p, c, ph = (_t(spark, root, n) for n in ("products", "categories", "price_history"))
    compare_with_sql(A.price_quartiles(p, ph), A.PRICE_QUARTILES_SQL, root)
    compare_with_sql(A.product_summary(p, c, ph), A.PRODUCT_SUMMARY_SQL, root)
    compare_with_sql(A.category_product_names(c, p), A.CATEGORY_PRODUCT_NAMES_SQL, root)
    compare_with_sql(A.category_distribution(p, c), A.CATEGORY_DISTRIBUTION_SQL, root, ordered=True)


def test_approx_quartiles_within_rank_error(spark, root):
    p, ph = _t(spark, root, "products"), _t(spark, root, "price_history")
    got = {r.category_id: r for r in A.approx_price_quartiles(p, ph).collect()}
    prices = duck(root).execute(
        "SELECT p.category_id, ph.price FROM products p JOIN price_history ph ON ph.product_id = p.id"
    ).fetchall()
    groups: dict = {}
    for cat, price in prices:
        groups.setdefault(cat, []).append(float(price))
    assert len(got) == len(groups)
    for key, values in groups.items():
        row = got[key]
        ordered = sorted(values)
        n = len(ordered)
        assert row.observation_count == n
        assert row.q1 <= row.q2 <= row.q3
        for p_, q in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == float(q)]
            assert ranks and min(abs(r - p_ * n) for r in ranks) <= 0.01 * n + 1
