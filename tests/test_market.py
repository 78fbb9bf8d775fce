"""Offer, alert-limit and feed-health reports against DuckDB; loads of configured sources."""

import pytest

from pricelake.operators import market as K
from pricelake.plans import jobs, load
from pricelake.plans.lake import Lake
from pricelake.sources.tables import read_table
from tests.helpers import compare_with_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reports(spark, folder, request):
    root = request.getfixturevalue(folder)
    compare_with_sql(jobs.category_price_floor(spark, root), K.CATEGORY_PRICE_FLOOR_SQL, root)
    compare_with_sql(jobs.alert_threshold_preview(spark, root), K.ALERT_THRESHOLD_PREVIEW_SQL, root)
    compare_with_sql(jobs.source_health(spark, root), K.SOURCE_HEALTH_SQL, root)


def test_configured_sources_keep_or_get_their_url(spark, sf001, tmp_path):
    payloads = read_table(spark, sf001, "feed_payloads")
    known = {r.name: r.base_url for r in read_table(spark, sf001, "competitors").collect()}
    landed = {r.source for r in payloads.where("source is not null and feed <> 'seed'").collect()}
    sources = {name: "https://made-up.example" for name in landed} | {"Never landed": "https://none.example"}
    report = load.ingest_configured_sources(Lake(spark, str(tmp_path / "a"), base=sf001), payloads, sources).collect()
    assert {r.source: r.base_url for r in report} == {n: known.get(n, "https://made-up.example") for n in landed}
    everything = load.ingest_feeds(Lake(spark, str(tmp_path / "b"), base=sf001), payloads).where("source is not null")
    assert {(r.source, r.payloads, r.prices_recorded, r.alerts_generated) for r in report} == {
        (r.source, r.payloads, r.prices_recorded, r.alerts_generated) for r in everything.collect()}
