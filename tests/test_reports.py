"""Dashboard queries against DuckDB, including the filter edge cases."""

import datetime as dt

import pytest

from pricelake.operators import reports as R
from pricelake.sources.tables import read_table
from tests.helpers import compare_with_sql, duck


@pytest.fixture(params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _t(spark, root, name):
    return read_table(spark, root, name)


def test_unfiltered(spark, root):
    p, c, k, ph = (_t(spark, root, n) for n in ("products", "categories", "competitors", "price_history"))
    compare_with_sql(R.products_with_category(p, c), R.PRODUCTS_WITH_CATEGORY_SQL, root)
    compare_with_sql(R.prices_with_competitor(ph, k), R.PRICES_WITH_COMPETITOR_SQL, root)
    compare_with_sql(R.filter_by_category(p, c), R.FILTER_BY_CATEGORY_SQL, root)
    compare_with_sql(R.filter_by_competitor(ph, k), R.FILTER_BY_COMPETITOR_SQL, root)
    compare_with_sql(R.prices_for_products(ph, p, c), R.PRICES_FOR_PRODUCTS_SQL, root)
    compare_with_sql(R.competitor_comparison(ph, p, c, k), R.COMPETITOR_COMPARISON_SQL, root, ordered=True)
    compare_with_sql(R.search_products(p), R.SEARCH_PRODUCTS_SQL, root)
    compare_with_sql(R.filter_options(p, c, k, ph), R.FILTER_OPTIONS_SQL, root)
    compare_with_sql(R.alerts_feed(_t(spark, root, "price_alerts")), R.ALERTS_FEED_SQL, root, ordered=True)
    compare_with_sql(R.run_history(_t(spark, root, "scrape_runs"), k), R.RUN_HISTORY_SQL, root, ordered=True)
    al = _t(spark, root, "price_alerts")
    compare_with_sql(R.kpi_summary(p, c, k, ph, al), R.KPI_SUMMARY_SQL, root)


def test_series_of_a_name(spark, root):
    p, k, ph = (_t(spark, root, n) for n in ("products", "competitors", "price_history"))
    name = R.most_recently_priced_name(p, ph).collect()[0]["name"]
    sql = R.product_price_series_sql(R.MOST_RECENTLY_PRICED_NAME_SQL)
    compare_with_sql(R.product_price_series(p, ph, k, name), sql, root, ordered=True)
    assert R.product_price_series(p, ph, k, "no such product ☃").count() == 0


def test_filters_with_lists(spark, sf01):
    p, c, k, ph = (_t(spark, sf01, n) for n in ("products", "categories", "competitors", "price_history"))
    cats = [r.name for r in c.orderBy("id").limit(3).collect()]
    comps = [r.name for r in k.orderBy("id").limit(2).collect()]
    con = duck(sf01)
    expect = con.execute(
        "SELECT count(*) FROM products p JOIN categories c ON c.id = p.category_id WHERE c.name IN (?, ?, ?)",
        cats).fetchone()[0]
    assert R.filter_by_category(p, c, cats).count() == expect
    assert R.filter_by_category(p, c, []).count() == 0
    assert R.filter_by_category(p, c, cats + ["All"]).count() == p.count()
    expect = con.execute(
        "SELECT count(*) FROM price_history ph JOIN competitors c ON c.id = ph.competitor_id WHERE c.name IN (?, ?)",
        comps).fetchone()[0]
    assert R.filter_by_competitor(ph, k, comps).count() == expect
    assert R.prices_for_products(ph, p, c, []).count() == 0
    row = R.kpi_summary(p, c, k, ph, _t(spark, sf01, "price_alerts"), [], comps).collect()[0]
    assert row.total_products == 0 and row.avg_price == 0.0
    row = R.kpi_summary(p, c, k, ph, _t(spark, sf01, "price_alerts"), cats, comps,
                        dt.date(2024, 6, 1)).collect()[0]
    exp = con.execute("""
        SELECT CAST(sum(ph.price) AS DOUBLE) / count(*) FROM price_history ph
        JOIN products p ON p.id = ph.product_id JOIN categories c ON c.id = p.category_id
        JOIN competitors k ON k.id = ph.competitor_id
        WHERE c.name IN (?, ?, ?) AND k.name IN (?, ?)""", cats + comps).fetchone()[0]
    assert abs(row.avg_price - (exp or 0.0)) < 1e-9
    cmp = R.competitor_comparison(ph, p, c, k, cats, comps).toPandas()
    assert set(cmp.competitor_name) <= set(comps)


def test_search_is_unicode_case_insensitive(spark):
    # Made-up product names for the test.
    df = spark.createDataFrame([(1, "A-1", "Café Latte"), (2, "A-2", "Prod X"), (3, "A-3", None),
                                (4, "A-4", "Pro mug")], "id long, sku string, name string")
    assert [r.id for r in R.search_products(df, "CAFÉ").collect()] == [1]
    assert sorted(r.id for r in R.search_products(df, "Pro.").collect()) == [2, 4]
    assert R.search_products(df, "").count() == 4


def test_comparison_aggregates_by_hashing_before_joins(spark):
    """Newest rows need no sort of the history: the highest id wins among equal times."""
    at = dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [(i, 1, 1, i % 97 / 2, i % 2 == 0, at + dt.timedelta(microseconds=step))
            for i, step in [(5, 0), (9, 1), (7, 1), (1 << 60, 0)]]
    history = spark.createDataFrame(
        rows, "id long, product_id long, competitor_id long, price double, in_stock boolean, scraped_at timestamp_ntz")
    history = history.withColumn("price", history["price"].cast("decimal(10,2)"))
    products = spark.createDataFrame([(1, "S-1", "Lamp", 1)], "id long, sku string, name string, category_id long")
    names = spark.createDataFrame([(1, "Shop")], "id long, name string")
    out = R.competitor_comparison(history, products, names, names)
    assert [(float(r.price), r.in_stock) for r in out.collect()] == [(4.5, False)]
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()
