"""Audit, cascade delete, table writes and ad-hoc SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelake.operators import history as H
from pricelake.operators import quality as Q
from pricelake.plans import sql as SQL
from pricelake.sources import tables as TB
from tests.helpers import compare_with_sql, duck

NAMES = ("competitors", "categories", "products", "price_history", "price_alerts", "scrape_runs")


@pytest.fixture(params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _tables(spark, root):
    return {n: TB.read_table(spark, root, n) for n in NAMES}


def test_audit(spark, root):
    compare_with_sql(Q.audit_constraints(_tables(spark, root)), Q.AUDIT_CONSTRAINTS_SQL, root)


def test_cascade(spark, root):
    t = _tables(spark, root)
    pid = t["products"].agg(F.min("id")).collect()[0][0]
    cid = t["competitors"].agg(F.max("id")).collect()[0][0]
    kid = t["categories"].agg(F.min("id")).collect()[0][0]
    def ids(v):
        return spark.createDataFrame([(v,)], "id long")

    new, report = Q.cascade_delete(t, ids(pid), ids(cid), ids(kid))
    rep = {r.table_name: r for r in report.collect()}
    con = duck(root)
    q = con.execute
    assert rep["price_history"].rows_after == q(
        f"SELECT count(*) FROM price_history WHERE product_id IS DISTINCT FROM {pid} "
        f"AND competitor_id IS DISTINCT FROM {cid}").fetchone()[0]
    assert rep["price_alerts"].rows_after == q(
        f"SELECT count(*) FROM price_alerts WHERE product_id IS DISTINCT FROM {pid}").fetchone()[0]
    assert rep["products"].values_nulled == q(
        f"SELECT sum(CAST(category_id IS NOT DISTINCT FROM {kid} AS INT)"
        f" + CAST(source_competitor_id IS NOT DISTINCT FROM {cid} AS INT)) FROM products "
        f"WHERE id IS DISTINCT FROM {pid}").fetchone()[0]
    assert rep["scrape_runs"].values_nulled == q(
        f"SELECT count(*) FROM scrape_runs WHERE competitor_id = {cid}").fetchone()[0]
    assert new["products"].where(F.col("category_id") == kid).count() == 0
    for name in NAMES:
        assert rep[name].rows_before == t[name].count()
        assert rep[name].rows_after == new[name].count()


def test_write_and_scan(spark, sf01):
    t = _tables(spark, sf01)
    target = os.path.join(tempfile.mkdtemp(prefix="pricelake-tables-"), "out")
    report = {(r.table_name, r.partition_date): r.row_count for r in TB.write_tables(t, target).collect()}
    for name in NAMES:
        assert sum(v for (n, _), v in report.items() if n == name) == t[name].count()
    back = TB.read_table(spark, target, "price_history")
    assert back.exceptAll(t["price_history"]).count() == 0 and t["price_history"].exceptAll(back).count() == 0
    scanned = {r.table_name: r.row_count for r in TB.scan_tables(spark, target).collect()}
    assert scanned == {n: t[n].count() for n in NAMES}


def test_scan_missing_and_legacy(spark, sf01):
    root = tempfile.mkdtemp(prefix="pricelake-legacy-")
    TB.read_table(spark, sf01, "price_alerts").write.parquet(os.path.join(root, "alerts.parquet"))
    counts = {r.table_name: r.row_count for r in TB.scan_tables(spark, root).collect()}
    assert counts["price_alerts"] == TB.read_table(spark, sf01, "price_alerts").count()
    assert counts["products"] == 0 and counts["scrape_runs"] == 0


def test_adhoc_sql(spark, sf01):
    out = SQL.adhoc_sql(spark, sf01, SQL.CATEGORY_PRICE_FLOOR, {"min_price": 10})
    assert out.where("cheapest < 10").count() == 0
    n = SQL.adhoc_sql(spark, sf01, "SELECT count(*) AS n FROM v_latest_prices WHERE price > :p", {"p": 0})
    assert n.collect()[0].n == duck(sf01).execute(
        "SELECT count(*) FROM (SELECT DISTINCT product_id, competitor_id FROM price_history) s").fetchone()[0] \
        - duck(sf01).execute("SELECT count(*) FROM (" + H.LATEST_PRICES_SQL +
                             ") l WHERE price <= 0 OR price IS NULL").fetchone()[0]
