"""Merging batches into the stored tables: dimensions, catalog and prices.

Every merge is a pure function from the current tables and a batch to the
rows of the new table (or to the rows to append). Rows that share a key
within a batch apply in order of ``scraped_at, batch_id, seq``. Nothing is
updated in place: callers write the result as a new snapshot or append it.
"""

from __future__ import annotations

import itertools
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions import columns as C
from pricelake.functions import jsonpath as J
from pricelake.functions import merge_patch as MP
from pricelake.operators import series as S
from pricelake.operators.identity import assign_ids
from pricelake.sources.staging import staged

APPLY_ORDER = ["scraped_at", "batch_id", "seq"]
CATALOG_COLUMNS = ["sku", "id", "name", "category_name", "attributes", "source_name", "first_seen_at",
                   "updated_at"]


def _order() -> Column:
    return F.struct(*APPLY_ORDER)


def apply_order_text() -> Column:
    """The apply order as text that sorts the same way (for pandas groups)."""
    return F.concat_ws("|", F.date_format("scraped_at", "yyyyMMddHHmmssSSSSSS"),
                       F.lpad(F.col("batch_id").cast("string"), 20, "0"),
                       F.lpad(F.col("seq").cast("string"), 20, "0"))


# --- dimensions ----------------------------------------------------------------------

def register_names(existing: DataFrame, candidates: DataFrame, extra: dict[str, Column] | None = None
                   ) -> DataFrame:
    """Existing rows plus one new row per candidate name not yet present.

    ``candidates`` has ``name`` and any columns named in ``extra``. Returns
    the new table (existing columns plus ``is_new``). Names compare exactly.
    """
    fresh = (candidates.where(F.col("name").isNotNull())
             .join(existing.select("name"), "name", "left_anti"))
    fresh = assign_ids(fresh, "name", existing)
    cols = [c for c in existing.columns if c not in ("id", "name")]
    extra = extra or {}
    new_rows = fresh.select("id", "name", *[(extra[c] if c in extra else F.lit(None).cast(existing.schema[c].dataType))
                                            .alias(c) for c in cols])
    return (existing.withColumn("is_new", F.lit(False))
            .unionByName(new_rows.withColumn("is_new", F.lit(True))))


def feed_source_names(payloads: DataFrame) -> DataFrame:
    """Distinct non-null source names of non-seed payloads, with their first fetch time."""
    return (payloads.where(~F.col("feed").eqNullSafe("seed") & F.col("source").isNotNull())
            .groupBy(F.col("source").alias("name")).agg(F.min("fetched_at").alias("first_seen")))


def ensure_competitors(competitors: DataFrame, names: DataFrame) -> DataFrame:
    """Register unseen competitor names; existing rows stay as they are."""
    return register_names(competitors, names, {"created_at": F.col("first_seen")})


def ensure_categories(categories: DataFrame, names: DataFrame) -> DataFrame:
    """Register unseen category names."""
    return register_names(categories, names.select("name").distinct())


def stand_in_base_url(name: Column) -> Column:
    """'https://' + the name lower-cased without non-alphanumerics + '.example'."""
    return F.concat(F.lit("https://"), F.regexp_replace(F.lower(name), "[^a-z0-9]", ""), F.lit(".example"))


def upsert_competitors(competitors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Insert competitors, or overwrite the base URL of those whose name exists.

    ``pairs`` has ``name, base_url`` (and optionally ``first_seen``). The
    matched flag decides, so a null URL in the batch can overwrite.
    """
    batch = pairs.select("name", F.col("base_url").alias("_url"), "first_seen").dropDuplicates(["name"])
    matched = (competitors.join(batch, "name", "left")
               .select("id", "name", F.when(F.col("_url").isNotNull() | F.col("first_seen").isNotNull(),
                                            F.col("_url")).otherwise(F.col("base_url")).alias("base_url"),
                       "created_at", F.lit(False).alias("is_new")))
    fresh = assign_ids(batch.join(competitors.select("name"), "name", "left_anti"), "name", competitors)
    return matched.unionByName(fresh.select("id", "name", F.col("_url").alias("base_url"),
                                            F.col("first_seen").alias("created_at"),
                                            F.lit(True).alias("is_new")))


# --- catalog -------------------------------------------------------------------------

def stored_catalog(products: DataFrame, categories: DataFrame, competitors: DataFrame) -> DataFrame:
    """One row per sku (lowest id wins), with category and source names."""
    first = F.min_by(F.struct(*[c for c in products.columns if c != "sku"]), "id").alias("_p")
    per_sku = products.groupBy("sku").agg(first).select("sku", "_p.*")
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    comps = competitors.select(F.col("id").alias("source_competitor_id"), F.col("name").alias("source_name"))
    return (per_sku.join(cats.dropDuplicates(["category_id"]), "category_id", "left")
            .join(comps.dropDuplicates(["source_competitor_id"]), "source_competitor_id", "left"))


def _marks(products: DataFrame, field: str) -> Column:
    """What the lake remembers of a product's values; null where it keeps no marks."""
    return F.col(f"marks.{field}") if "marks" in products.columns else F.lit(None).cast(
        "map<string,struct<scraped_at:timestamp_ntz,batch_id:bigint,seq:bigint>>")


def _shallow_merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per sku: the stored document's members overlaid by each record's
    members in apply order (last writer per top-level key wins).

    Members that a record set keep their place in that order, as ``places``.
    Stored ones without a place count as older than all records.

    An aggregate per (sku, key), combined map-side, so a sku with many
    records is never gathered whole.
    """
    def members(doc_col: str) -> Column:
        return F.explode(F.coalesce(J.as_members(J.parse(doc_col)),
                                    F.try_variant_get(F.parse_json(F.lit("{}")), "$", "map<string,variant>")))

    rank_stored = F.struct(F.lit(0).alias("r"), F.lit(None).cast("timestamp_ntz").alias("scraped_at"),
                           F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("long").alias("seq"))
    rank_batch = F.struct(F.lit(1).alias("r"), *APPLY_ORDER)
    from_stored = (stored.join(batch.select("sku").distinct(), "sku", "left_semi")
                   .select("sku", _marks(stored, "members").alias("_places"), members("attributes").alias("_k", "_v")))
    place = F.try_element_at("_places", F.col("_k"))
    from_stored = from_stored.select("sku", F.when(place.isNull(), rank_stored).otherwise(
        F.struct(F.lit(1).alias("r"), *[place[c].alias(c) for c in APPLY_ORDER])).alias("_o"), "_k", "_v")
    from_batch = batch.select("sku", rank_batch.alias("_o"), members("attributes_json").alias("_k", "_v"))
    entries = from_stored.unionByName(from_batch).withColumn("_v", F.to_json("_v"))
    last = entries.groupBy("sku", "_k").agg(F.max(F.struct("_o", "_v")).alias("_l"))
    # Gathered as text, each member once; both maps are made of that.
    members_of = last.groupBy("sku").agg(F.collect_list(F.struct("_k", "_l._o", "_l._v")).alias("_all"))
    document = F.transform("_all", lambda e: F.struct(e["_k"], F.parse_json(e["_v"])))
    placed = F.transform(F.filter("_all", lambda e: e["_o"]["r"] == 1),
                         lambda e: F.struct(e["_k"], F.struct(*[e["_o"][c].alias(c) for c in APPLY_ORDER])))
    return members_of.select("sku", F.to_json(F.map_from_entries(document)).alias("attributes"),
                             F.map_from_entries(placed).alias("places"))


_FOLD_SCHEMA = "key string, slice long, composed string"
_APPLY_SCHEMA = "key string, doc string"


def _groups(batches, keys: list[str]):
    """``(key values, rows)`` of each group in sorted batches, rows as dicts.

    Rows arrive sorted by ``keys`` within the partition, so a group may span
    batches but never interleaves with another. Groups and rows are passed on
    as they come, never gathered.
    """
    rows = (row for pdf in batches for row in pdf.to_dict("records"))
    return itertools.groupby(rows, key=lambda row: tuple(row[c] for c in keys))


def _frames(records, columns: list[str], chunk: int = 256):
    """Records as data frames of at most ``chunk`` rows."""
    records = iter(records)
    while part := list(itertools.islice(records, chunk)):
        yield pd.DataFrame(part, columns=columns)


def _sorted_partitions(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Hash-partition by ``keys`` and sort each partition by ``keys + order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def _composed(batches):
    for (key, slice_), rows in _groups(batches, ["key", "slice"]):
        node = MP.IDENTITY
        for r in rows:
            ok, value = MP.loads_or_none(r["patch"])
            if ok:
                node = MP.compose(node, MP.from_patch(value))
        yield key, int(slice_), json.dumps(node)


def _compose_partition(batches):
    return _frames(_composed(batches), ["key", "slice", "composed"])


def _applied(batches):
    for (key,), rows in _groups(batches, ["key"]):
        doc = {}
        for r in rows:
            if r["slice"] < 0:  # the stored document sorts before its patches
                ok, stored = MP.loads_or_none(r["composed"])
                doc = stored if ok else {}
            else:
                doc = MP.apply(doc, json.loads(r["composed"]))
        yield key, MP.dumps(doc)


def _apply_partition(batches):
    return _frames(_applied(batches), ["key", "doc"])


def fold_patches(patches: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Compose each key's patches in order: ``key, ts, ord, patch`` →
    ``key, slice, composed``.

    Keys with many patches are cut into time slices first, so a group holds
    at most about ``slice_rows`` patches; the slices are folded again per
    key afterwards.
    """
    sliced = S.slice_series(patches, ["key"], "ts", slice_rows)
    rows = sliced.select("key", F.col(S.SLICE).alias("slice"), "ord", "patch")
    return _sorted_partitions(rows, ["key", "slice"], ["ord"]).mapInPandas(_compose_partition, _FOLD_SCHEMA)


def deep_merge(stored_docs: DataFrame, patches: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Final document per key: the stored document (``key, doc``; null or
    bad text counts as {}) with the key's patches applied in order."""
    folded = fold_patches(patches, slice_rows)
    base = stored_docs.select("key", F.lit(-1).cast("long").alias("slice"), F.col("doc").alias("composed"))
    base = base.join(patches.select("key").distinct(), "key", "left_semi")
    both = folded.unionByName(base)
    return _sorted_partitions(both, ["key"], ["slice"]).mapInPandas(_apply_partition, _APPLY_SCHEMA)


def upsert_catalog(products: DataFrame, categories: DataFrame, competitors: DataFrame, batch: DataFrame,
                   mode: str = "shallow", slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """The new catalog, one row per sku, after merging a transformed batch.

    ``mode``: ``shallow`` overwrites name, category and source and merges
    attributes shallowly; ``patch`` keeps stored categories and deep-merges;
    ``bulk`` also keeps stored sources. Existing skus keep id and
    first_seen_at; new skus get new ids.

    ``products`` may have a column ``marks``, with the place in the apply order
    of the records that set the stored values. A shallow merge then returns it
    too, and a value only gives way to a later one. So batches give the same
    catalog in whatever order they arrive.
    """
    marked = "marks" in products.columns
    stored = stored_catalog(products, categories, competitors)
    o = _order()
    per_sku = batch.groupBy("sku").agg(
        F.max_by(F.struct("name", "category", "source", "scraped_at"), o).alias("_last"), F.max(o).alias("_place"),
        F.min_by(F.struct("category", "source", "scraped_at"), o).alias("_first"))
    if mode == "shallow":
        docs = _shallow_merge(stored, batch)
    else:
        patches = batch.select(F.col("sku").alias("key"), F.col("scraped_at").alias("ts"),
                               apply_order_text().alias("ord"), F.col("attributes_json").alias("patch"))
        docs = deep_merge(stored.select(F.col("sku").alias("key"), F.col("attributes").alias("doc")),
                          patches.select("key", "ts", "ord", "patch"), slice_rows) \
            .select(F.col("key").alias("sku"), F.col("doc").alias("attributes"))
    s = stored.select(*[F.col(c).alias("_s_" + c) for c in stored.columns])
    touched = (per_sku.join(s, per_sku["sku"] == s["_s_sku"], "left").join(docs, "sku", "left"))
    existed = F.col("_s_sku").isNotNull()
    category = F.col("_last.category")
    source = F.col("_last.source")
    if mode in ("patch", "bulk"):
        category = F.when(existed, F.col("_s_category_name")).otherwise(F.col("_first.category"))
    if mode == "bulk":
        source = F.when(existed, F.col("_s_source_name")).otherwise(F.col("_first.source"))
    first_seen = F.when(existed, F.col("_s_first_seen_at")).otherwise(F.col("_first.scraped_at"))
    new = {"name": F.col("_last.name"), "category_name": category, "source_name": source, "updated_at": F.col("_last.scraped_at")}
    columns = CATALOG_COLUMNS
    if marked and mode == "shallow":
        columns = [*CATALOG_COLUMNS, "marks"]
        older = F.coalesce(F.col("_s_marks.last") > F.col("_place"), F.lit(False))
        new = {c: F.when(older, F.col(f"_s_{c}")).otherwise(v) for c, v in new.items()}
        # Of products that loads added, the earliest record may still come.
        made_at = F.when(existed, F.least("_s_marks.made_at", F.when(F.col("_s_marks.made_at").isNotNull(), F.col("_first.scraped_at")))
                         ).otherwise(F.col("_first.scraped_at"))
        first_seen = F.coalesce(made_at, first_seen)
        new["marks"] = F.struct(F.greatest("_s_marks.last", "_place").alias("last"), made_at.alias("made_at"),
                                F.col("places").alias("members"))
    merged = touched.select(
        "sku", F.col("_s_id").alias("id"), F.coalesce("attributes", F.lit("{}")).alias("attributes"),
        first_seen.alias("first_seen_at"), *[v.alias(c) for c, v in new.items()])
    if mode != "shallow":
        # Known products, new ones and clashing ids are read apart from here on, each of which would fold all patches again.
        merged = staged(merged, "merged-products")
    fresh = assign_ids(merged.where(F.col("id").isNull()).drop("id"), "sku", products)
    untouched = stored.join(per_sku.select("sku"), "sku", "left_anti").select(*columns)
    return (merged.where(F.col("id").isNotNull()).select(*columns)
            .unionByName(fresh.select(*columns)).unionByName(untouched))


def catalog_to_products(catalog: DataFrame, categories: DataFrame, competitors: DataFrame,
                        stored: DataFrame) -> DataFrame:
    """Catalog rows (names) back to the stored products layout (ids).

    A stored id that points to no known name has no name in the catalog; it is
    carried over from ``stored``, so untouched products stay as they are.
    """
    kept = stored.select("id", F.col("category_id").alias("_category"), F.col("source_competitor_id").alias("_source"))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")) \
        .dropDuplicates(["category_name"])
    comps = competitors.select(F.col("id").alias("source_competitor_id"), F.col("name").alias("source_name")) \
        .dropDuplicates(["source_name"])
    return (catalog.join(cats, "category_name", "left").join(comps, "source_name", "left")
            .join(kept, "id", "left")
            .select("id", "sku", "name",
                    F.when(F.col("category_name").isNull(), F.col("_category")).otherwise(F.col("category_id"))
                    .alias("category_id"), "attributes",
                    F.when(F.col("source_name").isNull(), F.col("_source")).otherwise(F.col("source_competitor_id"))
                    .alias("source_competitor_id"), "first_seen_at", "updated_at",
                    *[c for c in catalog.columns if c == "marks"]))


# --- prices --------------------------------------------------------------------------

def within_batch_time(history: DataFrame, batch: DataFrame, time: str = "scraped_at") -> DataFrame:
    """Stored rows inside the batch's time range, the only ones that can
    share a key with it. The two bounds are collected and pushed down to
    the Parquet scan (and to the scrape-date partitions of the lake)."""
    lo, hi = batch.agg(F.min("scraped_at"), F.max("scraped_at")).collect()[0]
    if lo is None:
        return history.where(F.lit(False))
    return history.where(F.col(time).between(C.wall_clock(lo), C.wall_clock(hi)))


def _batch_series_ids(products: DataFrame, competitors: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's (sku, competitor name) pairs with every matching
    (product_id, competitor_id); sized by the batch, not by the history."""
    p = products.select(F.col("id").alias("product_id"), "sku")
    c = competitors.select(F.col("id").alias("competitor_id"), F.col("name").alias("competitor_name"))
    series = batch.select("sku", F.col("source").alias("competitor_name")).distinct()
    return series.join(p, "sku").join(c, "competitor_name")


def stored_keys(history: DataFrame, products: DataFrame, competitors: DataFrame, batch: DataFrame) -> DataFrame:
    """``sku, competitor_name, scraped_at, id, currency`` of stored rows that
    share a key with the batch.

    The batch's keys are resolved to ids first, so the history is only
    joined with a table the size of the batch (never with the catalog).
    """
    ids = _batch_series_ids(products, competitors, batch)
    wanted = (batch.select("sku", F.col("source").alias("competitor_name"), "scraped_at").distinct()
              .join(ids, ["sku", "competitor_name"]))
    return (within_batch_time(history, batch).select("product_id", "competitor_id", "scraped_at", "id", "currency")
            .join(wanted, ["product_id", "competitor_id", "scraped_at"])
            .select("sku", "competitor_name", "scraped_at", "id", "currency"))


def append_prices(history: DataFrame, products: DataFrame, competitors: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch observations whose key is not stored yet; the first record per
    key in apply order wins."""
    firsts = (batch.groupBy("sku", F.col("source").alias("competitor_name"), "scraped_at")
              .agg(F.min_by(F.struct("price", "currency", "in_stock", "batch_id", "seq"),
                            F.struct("batch_id", "seq")).alias("_f"))
              .select("sku", "competitor_name", "scraped_at", "_f.*"))
    existing = stored_keys(history, products, competitors, batch).select("sku", "competitor_name", "scraped_at")
    return firsts.join(existing, ["sku", "competitor_name", "scraped_at"], "left_anti")


def upsert_prices(history: DataFrame, products: DataFrame, competitors: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch key: last price and stock state; the stored currency stays
    (lowest id), else the first batch record's currency."""
    key = ["sku", "competitor_name", "scraped_at"]
    agg = (batch.groupBy("sku", F.col("source").alias("competitor_name"), "scraped_at")
           .agg(F.max_by(F.struct("price", "in_stock"), F.struct("batch_id", "seq")).alias("_l"),
                F.min_by("currency", F.struct("batch_id", "seq")).alias("_c")))
    stored = (stored_keys(history, products, competitors, batch)
              .groupBy(*key).agg(F.min_by("currency", "id").alias("_sc"), F.lit(True).alias("existed")))
    return (agg.join(stored, key, "left")
            .select(*key, "_l.price", F.when(F.col("existed").isNotNull(), F.col("_sc")).otherwise(F.col("_c"))
                    .alias("currency"), "_l.in_stock", F.coalesce("existed", F.lit(False)).alias("existed")))


def previous_observation(history: DataFrame, products: DataFrame, competitors: DataFrame, batch: DataFrame,
                         slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """For each batch record, the last observation of its series strictly
    before it, from stored rows or earlier batch records.

    Candidates are reduced to the best one per (series, timestamp), where a
    batch record latest in apply order beats a stored row and stored rows
    rank by id; then each timestamp looks one step back with the skew-safe
    series window.
    """
    ids = _batch_series_ids(products, competitors, batch)
    stored = (history.join(ids, ["product_id", "competitor_id"])
              .select("sku", "competitor_name", "scraped_at",
                      F.struct(F.lit(0).alias("kind"), F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
                      .alias("_rank"), "price", "in_stock"))
    incoming = batch.select("sku", F.col("source").alias("competitor_name"), "scraped_at",
                            F.struct(F.lit(1).alias("kind"), F.col("batch_id").alias("a"), F.col("seq").alias("b"))
                            .alias("_rank"), "price", "in_stock")
    best = (stored.unionByName(incoming)
            .groupBy("sku", "competitor_name", "scraped_at")
            .agg(F.max_by(F.struct("price", "in_stock"), "_rank").alias("_best"))
            .withColumn("id", F.lit(0).cast("long")))
    keys = ["sku", "competitor_name"]
    w = S.series_window(keys, ["scraped_at"])
    stepped = S.with_context(best, keys, ["scraped_at"], 1, 0, slice_rows).select(
        "*", F.lag("_best").over(w).alias("_prev"), F.lag("scraped_at").over(w).alias("prev_scraped_at"))
    prev = S.own_rows(stepped).select(*keys, "scraped_at", "_prev", "prev_scraped_at")
    return (batch.select("batch_id", "seq", "sku", F.col("source").alias("competitor_name"), "scraped_at")
            .join(prev, [*keys, "scraped_at"], "left")
            .select("batch_id", "seq", F.col("_prev.price").cast("decimal(10,2)").alias("prev_price"),
                    F.col("_prev.in_stock").alias("prev_in_stock"), "prev_scraped_at"))


# --- attribute patches ---------------------------------------------------------------

_PATCH_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("slice", T.LongType()),
    T.StructField("start", T.StringType()), T.StructField("doc", T.StringType()),
    T.StructField("stored_state", T.StringType()), T.StructField("changed", T.BooleanType()),
])
_PATCH_COLUMNS = [f.name for f in _PATCH_SCHEMA.fields]


def _slice_starts(batches):
    for (key,), rows in _groups(batches, ["key"]):
        state, doc, original = "ok", None, None
        for r in rows:
            if r["slice"] < 0:  # the stored document sorts before its patches
                state = r["stored_state"]
                _, doc = MP.loads_or_none(r["composed"])
                original = doc
                continue
            start = doc
            if state == "ok":
                doc = MP.apply(doc, json.loads(r["composed"]))
            yield (key, int(r["slice"]), MP.dumps(start), MP.dumps(doc), state,
                   state == "ok" and not MP.same(doc, original))


def _slice_starts_partition(batches):
    return _frames(_slice_starts(batches), _PATCH_COLUMNS)


def _last_changes(batches):
    for (key, slice_), rows in _groups(batches, ["key", "slice"]):
        doc, last, first = None, None, True
        for r in rows:
            if r["stored_state"] != "ok":
                continue
            if first:
                doc, first = json.loads(r["start"]), False
            after = MP.merge_patch(doc, json.loads(r["patch"]))
            if not MP.same(after, doc):
                last = r["ts"]
            doc = after
        yield key, int(slice_), last


def _last_change_partition(batches):
    for frame in _frames(_last_changes(batches), ["key", "slice", "last_change"]):
        frame["last_change"] = pd.to_datetime(frame["last_change"])
        yield frame


def patch_attributes(products: DataFrame, patches: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Apply merge patches to product documents in issue order.

    Returns ``id, attributes, changed, updated_at`` for products with at
    least one applicable patch. A null stored document stays null and an
    unparseable one unchanged. Patches are folded per product and time
    slice, slices are applied in order to find each slice's starting
    document, and each slice is then replayed to find the last patch that
    changed the document; no step holds more than one slice of patches.
    """
    valid = (patches.where(J.parse("patch").isNotNull())
             .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    p = valid.select(F.col("product_id").cast("string").alias("key"), F.col("issued_at").alias("ts"),
                     F.concat_ws("|", F.date_format("issued_at", "yyyyMMddHHmmssSSSSSS"),
                                 F.lpad(F.col("patch_id").cast("string"), 20, "0")).alias("ord"),
                     "patch")
    sliced = S.slice_series(p, ["key"], "ts", slice_rows).withColumnRenamed(S.SLICE, "slice")
    folded = _sorted_partitions(sliced.select("key", "slice", "ord", "patch"), ["key", "slice"], ["ord"]) \
        .mapInPandas(_compose_partition, _FOLD_SCHEMA)
    doc_ok = J.parse("attributes").isNotNull()
    stored = (products.select(F.col("id").cast("string").alias("key"), "attributes", "updated_at")
              .join(p.select("key").distinct(), "key", "left_semi"))
    state = F.when(F.col("attributes").isNull(), F.lit("null")).when(~doc_ok, F.lit("bad")).otherwise(F.lit("ok"))
    base = stored.select("key", F.lit(-1).cast("long").alias("slice"), F.col("attributes").alias("composed"),
                         state.alias("stored_state"))
    starts = _sorted_partitions(folded.withColumn("stored_state", F.lit(None).cast("string")).unionByName(base),
                                ["key"], ["slice"]).mapInPandas(_slice_starts_partition, _PATCH_SCHEMA)
    replay = _sorted_partitions(sliced.select("key", "slice", "ts", "ord", "patch")
                                .join(starts.select("key", "slice", "start", "stored_state"), ["key", "slice"]),
                                ["key", "slice"], ["ord"]) \
        .mapInPandas(_last_change_partition, "key string, slice long, last_change timestamp_ntz")
    final = starts.groupBy("key").agg(F.max_by(F.struct("doc", "changed", "stored_state"), "slice").alias("_f"))
    changes = replay.groupBy("key").agg(F.max("last_change").alias("last_change"))
    out = stored.join(final, "key").join(changes, "key", "left")
    ok = F.col("_f.stored_state") == "ok"
    return out.select(
        F.col("key").cast("long").alias("id"),
        F.when(ok, F.col("_f.doc")).otherwise(F.col("attributes")).alias("attributes"),
        F.coalesce(F.col("_f.changed"), F.lit(False)).alias("changed"),
        F.coalesce("last_change", "updated_at").alias("updated_at"))
