"""Price cuts and how they end: short promotions against lasting cuts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions import columns as C
from pricelake.operators import history as H
from pricelake.operators import series as S

# Prices are in cents here. A "cut" is judged, an "open" one is not at the end of its slice, and a "price" tells later
# steps what happened in a slice.
_STEPS = pa.schema([("product_id", pa.int64()), ("competitor_id", pa.int64()), ("slice", pa.int64()), ("seq", pa.int64()),
                    ("kind", pa.string()), ("id", pa.int64()), ("scraped_at", pa.timestamp("us")), ("price", pa.int64()),
                    ("old", pa.int64()), ("low", pa.int64()), ("recovered_at", pa.timestamp("us"))])
_STEPS_DDL = ("product_id long, competitor_id long, slice long, seq long, kind string, id long, scraped_at timestamp_ntz, "
              "price long, old long, low long, recovered_at timestamp_ntz")


def taken_back(cuts: list[dict], price: int | None) -> list[dict]:
    """Remove and return the open cuts that a price takes back, newest first; None removes all.

    Old prices fall from the first open cut to the last, since the price that a
    cut starts from takes back all others up to it. So only the last ones need a
    look, and a low kept with the last cut holds for all before it.
    """
    done = []
    while cuts and (price is None or cuts[-1]["old"] <= price):
        cut = cuts.pop()
        if cuts:
            cuts[-1]["low"] = min(cuts[-1]["low"], cut["low"])
        done.append(cut)
    return done


def judge_slice(rows: Iterable[dict]) -> Iterator[dict]:
    """Judge the cuts of one slice of a series by its own rows.

    Slices of hot series also tell each price above all before it in the slice,
    with the lowest price since the one before: no other row can take back a cut
    of an earlier slice. Cuts that stay open follow.
    """
    cuts, high, low, seq = [], None, None, count()
    for row in rows:
        price = row["price"]
        if row["hot"] and (high is None or price > high):
            yield row | {"kind": "price", "low": low, "seq": next(seq)}
            high, low = price, None
        for cut in taken_back(cuts, price):
            yield cut | {"recovered_at": row["scraped_at"]}
        if cuts:
            cuts[-1]["low"] = min(cuts[-1]["low"], price)
        if row["old"] is not None:
            cuts.append(row | {"kind": "cut", "low": price})
        low = price if low is None else min(low, price)
    if row["hot"]:
        yield row | {"kind": "price", "price": None, "low": low, "seq": next(seq)}
    for cut in reversed(taken_back(cuts, None)):
        yield cut | {"kind": "open", "seq": next(seq)} if row["hot"] else cut


def judge_series(rows: Iterable[dict]) -> Iterator[dict]:
    """Judge the cuts that slices left open by what the later slices tell."""
    cuts: list[dict] = []
    for row in rows:
        if row["kind"] == "cut":
            yield row
        elif row["kind"] == "open":
            cuts.append(row)
        else:
            if cuts and row["low"] is not None:
                cuts[-1]["low"] = min(cuts[-1]["low"], row["low"])
            if row["price"] is not None:
                for cut in taken_back(cuts, row["price"]):
                    yield cut | {"recovered_at": row["scraped_at"]}
    yield from taken_back(cuts, None)


def _by_group(judge, *keys: str):
    """``judge`` for each run of rows with equal keys in a sorted partition, one batch in memory at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        judged = (out for _, group in groupby(rows, lambda row: [row[k] for k in keys]) for out in judge(group))
        while chunk := list(islice(judged, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, schema=_STEPS)
    return run


def price_cut_recovery(history: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """When each price cut was taken back, if ever, and the lowest price until then.

    A cut is a price drop that raises an alert. The first later price of its
    series that reaches the old price takes it back, however long that takes.

    Each series is read once in order, with only its open cuts in memory. Hot
    series are read in slices; what is open at the end of a slice is then judged
    by a few rows of each later slice. Rows that repeat the standing price can't
    change anything and are left out before.
    """
    w = S.series_window(H.KEYS, H.ORDER)
    cents = lambda c: (F.col(c) * 100).cast("long")
    dropped = C.price_change("_before", "price")["alert_type"] == "price_drop"
    steps = (S.with_context(history.select(*H.KEYS, *H.ORDER, "price"), H.KEYS, H.ORDER, 1, 0, slice_rows)
             .withColumn("_before", F.lag("price").over(w))
             .where((F.col(S.CONTEXT) == 0) & (F.col("_before").isNull() | (F.col("_before") != F.col("price"))))
             .select(*H.KEYS, F.col(S.SLICE).alias("slice"), *H.ORDER, F.col(S.HOT).alias("hot"), cents("price").alias("price"),
                     F.when(dropped, cents("_before")).alias("old")))
    judged = steps.sortWithinPartitions(*H.KEYS, "slice", *H.ORDER).mapInArrow(_by_group(judge_slice, *H.KEYS, "slice"), _STEPS_DDL)
    # Cuts that are judged already are spread by id, not gathered by series.
    spread = F.when(F.col("kind") == "cut", F.col("id"))
    judged = judged.repartition(*H.KEYS, spread).sortWithinPartitions(*H.KEYS, "slice", "seq").mapInArrow(
        _by_group(judge_series, *H.KEYS), _STEPS_DDL)
    money = lambda c, name: (F.col(c).cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast("decimal(10,2)").alias(name)
    return judged.select(F.col("id").alias("observation_id"), *H.KEYS, money("old", "old_price"), money("price", "new_price"),
                         F.col("scraped_at").alias("cut_at"), "recovered_at", money("low", "lowest_price"))


PRICE_CUT_RECOVERY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at, id) AS n FROM price_history),
c AS (SELECT a.*, n FROM (""" + H.GENERATE_ALERTS_SQL + """) a JOIN r ON r.id = observation_id WHERE alert_type = 'price_drop'),
b AS (SELECT observation_id, min(r.n) AS back FROM c LEFT JOIN r ON r.product_id = c.product_id
        AND r.competitor_id = c.competitor_id AND r.n > c.n AND r.price >= old_price GROUP BY observation_id)
SELECT observation_id, c.product_id, c.competitor_id, old_price, new_price, created_at AS cut_at,
       min(CASE WHEN r.n = back THEN r.scraped_at END) AS recovered_at,
       min(CASE WHEN back IS NULL OR r.n < back THEN r.price END) AS lowest_price
FROM c JOIN b USING (observation_id)
JOIN r ON r.product_id = c.product_id AND r.competitor_id = c.competitor_id AND r.n >= c.n AND (back IS NULL OR r.n <= back)
GROUP BY ALL
"""
