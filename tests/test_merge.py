"""Catalog, price and patch merges against plain-Python replays of the rules.

The batch is the transformed ``scraped_records`` table; the Python side
walks the same records one by one in apply order, the way a row-at-a-time
loader would.
"""

import json

import pytest
from pricelake.operators import merge as M
from pricelake.sources import records as Rec
from pricelake.sources.tables import read_table


@pytest.fixture(params=["sf01", "odd"])
def tables(spark, request):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    root = request.getfixturevalue(request.param)
    t = {n: read_table(spark, root, n) for n in
         ("products", "categories", "competitors", "price_history", "scraped_records", "attribute_patches",
          "feed_payloads")}
    t["batch"] = Rec.transform_records(t["scraped_records"])
    return t


def _batch_rows(t):
    rows = t["batch"].collect()
    return sorted(rows, key=lambda r: (r.scraped_at, r.batch_id, r.seq))


def _stored(t):
    cats = {r.id: r.name for r in t["categories"].collect()}
    comps = {r.id: r.name for r in t["competitors"].collect()}
    out = {}
    for r in sorted(t["products"].collect(), key=lambda r: r.id):
        if r.sku not in out:
            out[r.sku] = dict(id=r.id, name=r.name, category_name=cats.get(r.category_id),
                              attributes=r.attributes, source_name=comps.get(r.source_competitor_id),
                              first_seen_at=r.first_seen_at, updated_at=r.updated_at)
    return out


def _history_keys(t):
    sku = {r.id: r.sku for r in t["products"].collect()}
    comp = {r.id: r.name for r in t["competitors"].collect()}
    out = {}
    for r in sorted(t["price_history"].collect(), key=lambda r: r.id):
        if r.product_id in sku and r.competitor_id in comp:
            out.setdefault((sku[r.product_id], comp[r.competitor_id], r.scraped_at), r)
    return out


def test_append_and_upsert_prices(tables):
    t = tables
    stored = _history_keys(t)
    first, last = {}, {}
    for r in sorted(_batch_rows(t), key=lambda r: (r.scraped_at, r.batch_id, r.seq)):
        k = (r.sku, r.source, r.scraped_at)
        first.setdefault(k, r)
        last[k] = r
    appended = {(r.sku, r.competitor_name, r.scraped_at): r for r in
                M.append_prices(t["price_history"], t["products"], t["competitors"], t["batch"]).collect()}
    assert set(appended) == {k for k in first if k not in stored}
    for k, r in appended.items():
        assert (r.price, r.batch_id, r.seq) == (first[k].price, first[k].batch_id, first[k].seq)
    up = {(r.sku, r.competitor_name, r.scraped_at): r for r in
          M.upsert_prices(t["price_history"], t["products"], t["competitors"], t["batch"]).collect()}
    assert set(up) == set(first)
    for k, r in up.items():
        assert r.price == last[k].price and r.in_stock == last[k].in_stock
        assert r.existed == (k in stored)
        assert r.currency == (stored[k].currency if k in stored else first[k].currency)


def test_previous_observation(tables):
    t = tables
    sku = {r.id: r.sku for r in t["products"].collect()}
    comp = {r.id: r.name for r in t["competitors"].collect()}
    cands = {}
    for r in t["price_history"].collect():
        if r.product_id in sku and r.competitor_id in comp:
            cands.setdefault((sku[r.product_id], comp[r.competitor_id]), []).append(
                (r.scraped_at, (0, r.id, 0), r.price, r.in_stock))
    batch = _batch_rows(t)
    for r in batch:
        cands.setdefault((r.sku, r.source), []).append((r.scraped_at, (1, r.batch_id, r.seq), r.price, r.in_stock))
    got = {(r.batch_id, r.seq): r for r in
           M.previous_observation(t["price_history"], t["products"], t["competitors"], t["batch"], 2).collect()}
    assert len(got) == len(batch)
    for r in batch:
        earlier = [c for c in cands[(r.sku, r.source)] if c[0] < r.scraped_at]
        g = got[(r.batch_id, r.seq)]
        if not earlier:
            assert g.prev_scraped_at is None and g.prev_price is None
        else:
            best = max(earlier, key=lambda c: (c[0], c[1]))
            assert (g.prev_scraped_at, g.prev_price, g.prev_in_stock) == (best[0], best[2], best[3])


def test_dimensions(tables):
    t = tables
    payloads = t["feed_payloads"]
    names = M.feed_source_names(payloads)
    out = M.ensure_competitors(t["competitors"], names)
    existing = {r.name: r for r in t["competitors"].collect()}
    rows = {r.name: r for r in out.collect()}
    sources = {r.name for r in names.collect()}
    assert set(rows) == set(existing) | sources
    for n, r in rows.items():
        assert r.is_new == (n not in existing)
        if n in existing:
            assert (r.id, r.base_url) == (existing[n].id, existing[n].base_url)
    assert len({r.id for r in rows.values()}) == len(rows)
    again = M.ensure_competitors(out.drop("is_new"), names)
    assert again.where("is_new").count() == 0
    pairs = names.withColumn("base_url", M.stand_in_base_url(names["name"]))
    up = {r.name: r for r in M.upsert_competitors(t["competitors"], pairs).collect()}
    for n in sources:
        assert up[n].base_url == "https://" + "".join(ch for ch in n.lower() if ch.isascii() and ch.isalnum()) + ".example"
    for n, r in existing.items():
        if n not in sources:
            assert up[n].base_url == r.base_url


@pytest.mark.parametrize("mode", ["patch", "bulk"])
def test_patches_are_folded_once(spark, mode):
    """The catalog is read in several parts, none of which folds the patches again."""
    at = "timestamp_ntz'2024-01-01 00:00:00'"
    products = spark.sql(f"select 1L id, 'S-1' sku, 'Lamp' name, 1L category_id, '{{\"a\":1}}' attributes, "
                         f"1L source_competitor_id, {at} first_seen_at, {at} updated_at")
    names = spark.createDataFrame([(1, "Home")], "id long, name string")
    batch = spark.sql(f"select sku, 'New' name, 'Home' category, 'Home' source, {at} scraped_at, 1L batch_id, 1L seq, "
                      "'{\"b\":2}' attributes_json from values ('S-1'), ('S-2') t(sku)")
    out = M.upsert_catalog(products, names, names, batch, mode)
    assert {r.sku: json.loads(r.attributes) for r in out.collect()} == {"S-1": {"a": 1, "b": 2}, "S-2": {"b": 2}}
    assert "MapInPandas" not in out._jdf.queryExecution().executedPlan().toString()
