"""Streams equal their batch counterparts across micro-batch splits and restarts.

The stream input is the table split by time into several files in a fresh
folder; part of it lands, the query runs and stops, the rest lands and a
new query resumes from the checkpoint.
"""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.operators import history as H
from pricelake.plans import load as L
from pricelake.plans.lake import Lake
from pricelake.sources.tables import read_table
from pricelake.streaming import alerts as SA
from pricelake.streaming import ingest as SI
from pricelake.streaming import latest as SL


def _land(df, folder, order_col, pieces, shuffle=False):
    """Write ``df`` as ``pieces`` files into ``folder`` in order; return the file folders."""
    # A single ordered window is fine here: the test input is tiny.
    ranked = df.withColumn("_piece", (F.percent_rank().over(Window.orderBy(order_col)) * pieces).cast("int"))
    paths = []
    for i in range(pieces + 1):
        part = ranked.where(F.col("_piece") == i).drop("_piece")
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path + ".tmp")
        paths.append(path)
    return paths


def _publish(paths, folder, upto):
    """Hard-link the first ``upto`` pieces into the stream folder (once each)."""
    for p in paths[:upto]:
        src = p + ".tmp"
        for name in sorted(os.listdir(src)):
            target = os.path.join(folder, os.path.basename(p) + "-" + name)
            if name.endswith(".parquet") and not os.path.exists(target):
                os.link(os.path.join(src, name), target)


@pytest.fixture
def history(spark, sf001):
    return read_table(spark, sf001, "price_history")


def test_latest_and_alerts_with_restart(spark, history):
    staging = tempfile.mkdtemp(prefix="pricelake-stage-")
    inbox = tempfile.mkdtemp(prefix="pricelake-inbox-")
    # Order by id: arrival order, so late rows really arrive late.
    paths = _land(history, staging, "id", 4)
    out_latest = tempfile.mkdtemp(prefix="pricelake-latest-")
    out_alerts = tempfile.mkdtemp(prefix="pricelake-alerts-")
    _publish(paths, inbox, 2)
    SL.stream_latest_prices(spark, inbox, out_latest, files_per_batch=1).count()
    SA.stream_alerts(spark, inbox, out_alerts, files_per_batch=1).count()
    _publish(paths, inbox, len(paths))
    latest = SL.stream_latest_prices(spark, inbox, out_latest, files_per_batch=1)
    alerts = SA.stream_alerts(spark, inbox, out_alerts, files_per_batch=1)
    want_latest = {tuple(r) for r in H.latest_prices(history).collect()}
    assert {tuple(r) for r in latest.collect()} == want_latest
    want = {tuple(r) for r in H.generate_alerts(history).collect()}
    got = [tuple(r) for r in alerts.collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    strict = {tuple(r) for r in H.generate_alerts(history, limits=(-20, 30)).collect()}
    assert {tuple(r) for r in SA.current_alerts(spark, out_alerts, (-20, 30)).collect()} == strict != want


def test_late_rows_change_the_judgement_of_their_successors(spark):
    inbox, out = tempfile.mkdtemp(prefix="pricelake-inbox-"), tempfile.mkdtemp(prefix="pricelake-alerts-")
    rows = [(1, 100, "2024-01-01 10:00"), (2, 50, "2024-01-09 10:00"), (3, 51, "2024-01-05 10:00"), (4, 100, "2024-01-09 09:59"),
            (5, 100, "2023-12-31 10:00"), (6, 100, "2024-01-09 10:00"), (7, None, "2024-01-10 10:00")]

    def alerts():
        return {(r.observation_id, float(r.old_price), str(r.pct_change)) for r in SA.stream_alerts(spark, inbox, out).collect()}

    seen = []
    for n, price, at in rows:
        row = spark.sql(f"SELECT {n}L id, 1L product_id, 2L competitor_id, CAST({'null' if price is None else price} AS DECIMAL(10,2)) price, "
                        f"'USD' currency, CAST(null AS BOOLEAN) in_stock, TIMESTAMP_NTZ'{at}' scraped_at")
        row.coalesce(1).write.mode("append").parquet(inbox)
        seen.append(alerts())
    assert seen == [set(), {(2, 100.0, "-50.00")}, {(3, 100.0, "-49.00")}, {(3, 100.0, "-49.00"), (4, 51.0, "96.08"), (2, 100.0, "-50.00")},
                    *[{(3, 100.0, "-49.00"), (4, 51.0, "96.08"), (2, 100.0, "-50.00")} | more for more in
                      (set(), {(6, 50.0, "100.00")}, {(6, 50.0, "100.00")})]]


@pytest.mark.parametrize("order", ["fetched_at", "payload_id * 7919 % 101"])
def test_stream_ingest_equals_batch(spark, sf001, order):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payloads = read_table(spark, sf001, "feed_payloads")
    staging = tempfile.mkdtemp(prefix="pricelake-stage-")
    inbox = tempfile.mkdtemp(prefix="pricelake-inbox-")
    paths = _land(payloads.withColumn("_order", F.expr(order)), staging, "_order", 3)
    lake = Lake(spark, tempfile.mkdtemp(prefix="pricelake-stream-lake-"), base=sf001)
    _publish(paths, inbox, 2)
    SI.stream_ingest(spark, inbox, lake, 50, files_per_batch=1).count()
    _publish(paths, inbox, len(paths))
    streamed = {r.source: r.asDict() for r in SI.stream_ingest(spark, inbox, lake, 50, files_per_batch=1).collect()}
    batch_lake = Lake(spark, tempfile.mkdtemp(prefix="pricelake-batch-lake-"), base=sf001)
    batch = {r.source: r.asDict() for r in L.ingest_feeds(batch_lake, payloads, 50).collect()}
    assert streamed == batch
    for table in ("products", "price_history", "price_alerts", "categories"):
        one, other = ({tuple(r) for r in x.read(table).collect()} for x in (lake, batch_lake))
        assert one == other, table


class _Kept(dict):
    """Map state that counts how often it is written."""

    writes = 0

    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        return self[key]

    def updateValue(self, key, value):
        self.writes += 1
        self[key] = value


def test_state_is_written_per_series_not_per_day(monkeypatch):
    judge, day = SA._Judge(), 86_400_000_000
    judge.starts, judge.points = _Kept(), _Kept()
    points = [(i * day, i, 100 + i, True) for i in range(40)]
    judged = list(judge._judged((1, 2), set(points)))
    assert [(r[0], r[6]) for r in judged] == [(i, 99 + i if i else None) for i in range(40)]
    assert judge.points.writes == 1
    # Long series are cut, and rows that arrive late still meet their neighbours across blocks.
    monkeypatch.setattr(SA, "MOST_POINTS", 4)
    for late in (20 * day + 1, 5, 33 * day + 1, 50 * day):
        before = max(p for p in points if p[0] < late)
        after = min((p for p in points if p[0] > late), default=None)
        new = (late, 1000 + late, 7, False)
        found = {r[0]: r[6] for r in judge._judged((1, 2), {new})}
        assert found == {new[1]: before[2]} | ({after[1]: 7} if after else {})
        points.append(new)
    assert max(len(block[0]) for block in judge.points.values()) <= 4


def test_ingest_report_parses_no_payload(spark, sf001):
    lake = Lake(spark, tempfile.mkdtemp(prefix="pricelake-stream-lake-"), base=sf001)
    inbox = tempfile.mkdtemp(prefix="pricelake-inbox-")
    body = '[{"id": 1, "title": "Lamp", "price": 2.5, "category": "home"}]'
    spark.sql(f"select 1L payload_id, 'Shop' source, 'flat' feed, timestamp_ntz'2024-01-01 00:00:00' fetched_at, "
              f"200 status_code, '{body}' body").write.mode("overwrite").parquet(inbox)
    report = SI.stream_ingest(spark, inbox, lake)
    assert [(r.source, r.payloads, r.products_loaded, r.prices_recorded) for r in report.collect()] == [("Shop", 1, 1, 1)]
    assert "body" not in report._jdf.queryExecution().executedPlan().toString()
