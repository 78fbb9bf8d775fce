"""The catalog's past states, against a plain replay of the records, in one run or several."""

import pytest
from pyspark.sql import functions as F

from pricelake.operators.versions import catalog_versions
from pricelake.plans import jobs, load
from pricelake.plans.lake import Lake


def _replayed(records):
    by_sku = {}
    for r in sorted(records, key=lambda r: (r.sku, r.scraped_at, r.batch_id, r.seq)):
        by_sku.setdefault(r.sku, {})[r.scraped_at] = (r.name, r.category, r.source)
    out = set()
    for sku, states in by_sku.items():
        starts = []
        for at, state in states.items():
            if not starts or starts[-1][1] != state:
                starts.append((at, state))
        ends = [at for at, _ in starts[1:]] + [None]
        out |= {(sku, at, end, *state, end is None) for (at, state), end in zip(starts, ends)}
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_versions_equal_a_replay(spark, folder, request, tmp_path):
    records = jobs._batch(spark, request.getfixturevalue(folder)).cache()
    expected = _replayed(records.collect())
    assert expected
    assert {tuple(r) for r in catalog_versions(records, 3).collect()} == expected
    times = sorted(r[0] for r in records.select("scraped_at").distinct().collect())
    lake = Lake(spark, str(tmp_path))
    for part in (times[: len(times) // 3], times[len(times) // 3 : len(times) // 2], times[len(times) // 2 :]):
        run = records.where(F.col("scraped_at").between(F.lit(part[0]).cast("timestamp_ntz"), F.lit(part[-1]).cast("timestamp_ntz")))
        got = load.record_catalog_history(lake, run)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert {tuple(r) for r in load.record_catalog_history(lake, run).collect()} == expected  # a repeated run


def test_a_state_that_returns_is_a_new_version(spark):
    # Made-up records: seq 2 wins at noon, the next one repeats it, then the first name returns.
    rows = [(1, 1, "A", "10:00"), (1, 1, "X", "12:00"), (1, 2, "B", "12:00"), (2, 1, "B", "13:00"), (3, 1, "A", "14:00")]
    records = spark.createDataFrame(rows, "batch_id long, seq long, name string, at string").select(
        "batch_id", "seq", "name", F.lit("S").alias("sku"), F.lit("c").alias("category"), F.lit("s").alias("source"),
        F.concat(F.lit("2024-01-01 "), "at").cast("timestamp_ntz").alias("scraped_at"))
    got = [(r.name, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current) for r in catalog_versions(records).orderBy("valid_from").collect()]
    assert got == [("A", 10, 12, False), ("B", 12, 14, False), ("A", 14, None, True)]
