"""Ids of new rows stay distinct when hashes clash, and loads take chosen sources and limits."""

from pyspark.sql import functions as F

from pricelake.operators.identity import LOWEST, assign_ids, hashed_id
from pricelake.plans import load
from pricelake.plans.lake import Lake
from pricelake.sources.tables import read_table


def test_clashing_hashes_get_ids_of_their_own(spark):
    keys = spark.createDataFrame([(x,) for x in "abcdef"], "name string")
    stored = spark.createDataFrame([(1,), (3,)], "id long")
    ids = assign_ids(keys, "name", stored, lambda key: F.ascii(key).cast("long") % 4)  # clashes on purpose
    found = [r.id for r in ids.collect()]
    assert len(found) == len(set(found)) == 6 and not {1, 3} & set(found)
    more = assign_ids(spark.createDataFrame([("g",), ("h",)], "name string"), "name", ids, lambda key: F.lit(0).cast("long"))
    assert len({r.id for r in more.collect()} | set(found)) == 8


def test_ids_of_observations_depend_on_their_key_only(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("other")).withColumn("made", hashed_id("id", "other"))
    once = {(r.id, r.made) for r in rows.collect()}
    assert once == {(r.id, r.made) for r in rows.repartition(5).collect()} and len({made for _, made in once}) == 1000
    assert min(made for _, made in once) >= LOWEST


def test_load_of_one_source_with_strict_limits(spark, sf001, tmp_path):
    payloads = read_table(spark, sf001, "feed_payloads")
    name = payloads.where("feed = 'rich' and status_code = 200").first().source
    report = load.ingest_feeds(Lake(spark, str(tmp_path), base=sf001), payloads, sources=[name], limits=(-1e9, 1e9))
    assert [r.source for r in report.collect()] == [name]
    alerts = Lake(spark, str(tmp_path), base=sf001).appended("price_alerts")
    assert alerts.where("alert_type in ('price_drop', 'price_increase')").count() == 0
