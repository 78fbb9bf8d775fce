"""One job per query: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the tables as ``<name>.parquet``. Each job
reads what it needs with the declared schemas and returns a lazy
DataFrame; jobs that must persist something write it under the lake folder
(see :mod:`pricelake.session`) before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import session
from pricelake.operators import aggregates as A
from pricelake.operators import attributes as X
from pricelake.operators import history as H
from pricelake.operators import market as K
from pricelake.operators import matching
from pricelake.operators import merge as M
from pricelake.operators import monitoring, promotions
from pricelake.operators import quality as Q
from pricelake.operators import trends
from pricelake.plans import sql as SQL
from pricelake.sources import tables as TB
from pricelake.streaming import alerts as SA
from pricelake.streaming import ingest as SI
from pricelake.streaming import latest as SL
from pricelake.operators import reports as R
from pricelake.plans import load as L
from pricelake.plans.lake import Lake
from pricelake.operators import series as S
from pricelake.operators.identity import hashed_id
from pricelake.sources import feeds as FD
from pricelake.sources import records as Rec
from pricelake.sources.tables import read_table


def _ph(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_history")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _slices(spark: SparkSession) -> int:
    return S.slice_rows_setting(spark)


# --- price history series ---------------------------------------------------

def latest_prices(spark, root):
    return H.latest_prices(_ph(spark, root))


def price_changes(spark, root):
    return H.price_changes(_ph(spark, root), _slices(spark))


def next_price(spark, root):
    return H.next_price(_ph(spark, root), _slices(spark))


def rolling_avg_7(spark, root):
    return H.rolling_avg(_ph(spark, root), 7, "rolling_7d_avg", _slices(spark))


def rolling_avg_30(spark, root):
    return H.rolling_avg(_ph(spark, root), 30, "rolling_30d_avg", _slices(spark))


def calendar_keys(spark, root):
    return H.calendar_keys(_ph(spark, root))


def price_change(spark, root):
    return H.price_change(_ph(spark, root), _slices(spark))


def stock_change(spark, root):
    return H.stock_change(_ph(spark, root), _slices(spark))


def generate_alerts(spark, root):
    return H.generate_alerts(_ph(spark, root), _slices(spark))


def weekly_alert_counts(spark, root):
    return H.weekly_alert_counts(_ph(spark, root), _slices(spark))


def top_price_drops(spark, root):
    return H.top_price_drops(_ph(spark, root), 10, _slices(spark))


def out_of_stock_spells(spark, root):
    return H.out_of_stock_spells(_ph(spark, root), _slices(spark))


# --- aggregates ----------------------------------------------------------------

def daily_avg_price(spark, root):
    return A.daily_avg_price(_ph(spark, root))


def weekly_avg_price(spark, root):
    return A.weekly_avg_price(_ph(spark, root))


def price_gap(spark, root):
    return A.price_gap(_ph(spark, root))


def price_volatility(spark, root):
    return A.price_volatility(_ph(spark, root))


def price_histogram(spark, root):
    return A.price_histogram(_ph(spark, root))


def gap_filled_daily_prices(spark, root):
    return A.gap_filled_daily_prices(_ph(spark, root))


def date_spine(spark, root):
    return A.date_spine_from(_ph(spark, root))


def competitor_price_rank(spark, root):
    return A.competitor_price_rank(_ph(spark, root))


def price_quartiles(spark, root):
    return A.price_quartiles(_t(spark, root, "products"), _ph(spark, root))


def approx_price_quartiles(spark, root):
    return A.approx_price_quartiles(_t(spark, root, "products"), _ph(spark, root))


def product_summary(spark, root):
    return A.product_summary(_t(spark, root, "products"), _t(spark, root, "categories"), _ph(spark, root))


def category_product_names(spark, root):
    return A.category_product_names(_t(spark, root, "categories"), _t(spark, root, "products"))


def category_distribution(spark, root):
    return A.category_distribution(_t(spark, root, "products"), _t(spark, root, "categories"))


# --- dashboard reports -----------------------------------------------------------

def products_with_category(spark, root):
    return R.products_with_category(_t(spark, root, "products"), _t(spark, root, "categories"))


def prices_with_competitor(spark, root):
    return R.prices_with_competitor(_ph(spark, root), _t(spark, root, "competitors"))


def filter_by_category(spark, root):
    return R.filter_by_category(_t(spark, root, "products"), _t(spark, root, "categories"))


def filter_by_competitor(spark, root):
    return R.filter_by_competitor(_ph(spark, root), _t(spark, root, "competitors"))


def prices_for_products(spark, root):
    return R.prices_for_products(_ph(spark, root), _t(spark, root, "products"), _t(spark, root, "categories"))


def competitor_comparison(spark, root):
    return R.competitor_comparison(_ph(spark, root), _t(spark, root, "products"),
                                   _t(spark, root, "categories"), _t(spark, root, "competitors"))


def search_products(spark, root):
    return R.search_products(_t(spark, root, "products"))


def product_price_series(spark, root):
    """Price series of the product behind the newest observation."""
    products, history = _t(spark, root, "products"), _ph(spark, root)
    names = R.most_recently_priced_name(products, history).collect()
    name = names[0]["name"] if names else ""
    return R.product_price_series(products, history, _t(spark, root, "competitors"), name)


def kpi_summary(spark, root):
    return R.kpi_summary(_t(spark, root, "products"), _t(spark, root, "categories"),
                         _t(spark, root, "competitors"), _ph(spark, root), _t(spark, root, "price_alerts"))


def filter_options(spark, root):
    return R.filter_options(_t(spark, root, "products"), _t(spark, root, "categories"),
                            _t(spark, root, "competitors"), _ph(spark, root))


def alerts_feed(spark, root):
    return R.alerts_feed(_t(spark, root, "price_alerts"))


def category_price_floor(spark, root):
    return K.category_price_floor(_t(spark, root, "products"), _t(spark, root, "categories"), _ph(spark, root))


def alert_threshold_preview(spark, root):
    return K.alert_threshold_preview(_ph(spark, root), slice_rows=_slices(spark))


def match_products(spark, root):
    """Write which products are the same article, and return it."""
    return _write_and_read(spark, matching.match_products(_products(spark, root)), "product_matches")


def rival_price_gap(spark, root):
    return matching.rival_price_gap(match_products(spark, root), _ph(spark, root))


def category_price_index(spark, root):
    return trends.category_price_index(_t(spark, root, "products"), _ph(spark, root))


def price_followers(spark, root):
    return trends.price_followers(_ph(spark, root), slice_rows=_slices(spark))


def price_cut_recovery(spark, root):
    return promotions.price_cut_recovery(_ph(spark, root), _slices(spark))


def assortment_changes(spark, root):
    return monitoring.assortment_changes(_ph(spark, root))


def feed_structure_drift(spark, root):
    return monitoring.feed_structure(_payloads(spark, root))


def quarantine_price_errors(spark, root):
    """Write implausible prices to a quarantine table and the history without them; return the former."""
    lake, history = new_lake(spark, root), _ph(spark, root)
    suspects = lake.stage("price_history_quarantine", monitoring.suspect_prices(history, slice_rows=_slices(spark)))
    lake.stage("price_history_plausible", history.join(suspects.select("id"), "id", "left_anti"))
    return suspects


def source_health(spark, root):
    return K.source_health(_t(spark, root, "competitors"), _t(spark, root, "scrape_runs"), _ph(spark, root))


def run_history(spark, root):
    return R.run_history(_t(spark, root, "scrape_runs"), _t(spark, root, "competitors"))


# --- product attribute documents --------------------------------------------------

def _products(spark, root):
    session.json_settings(spark)
    return _t(spark, root, "products")


def json_extract_text(spark, root):
    return X.json_extract_text(_products(spark, root))


def json_extract_array(spark, root):
    return X.json_extract_array(_products(spark, root))


def json_contains(spark, root):
    return X.json_contains(_products(spark, root))


def json_explode_specs(spark, root):
    return X.json_explode_specs(_products(spark, root))


def json_flatten_typed(spark, root):
    return X.json_flatten_typed(_products(spark, root))


def json_path_equals(spark, root):
    return X.json_path_equals(_products(spark, root))


def json_keys(spark, root):
    return X.json_keys(_products(spark, root))


def json_length(spark, root):
    return X.json_length(_products(spark, root))


def json_search(spark, root):
    return X.json_search(_products(spark, root))


def json_brand_column(spark, root):
    """Write the catalog with a materialised ``brand`` column; return its key columns."""
    out = session.new_output_dir(spark, "products_with_brand")
    X.with_brand(_products(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("id", "sku", "name", "brand")


# --- feeds and records ------------------------------------------------------------

def _payloads(spark, root):
    session.json_settings(spark)
    return _t(spark, root, "feed_payloads")


def _records(spark, root):
    session.json_settings(spark)
    return _t(spark, root, "scraped_records")


def _write_and_read(spark, df: DataFrame, name: str) -> DataFrame:
    out = session.new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def scan_feed_payloads(spark, root):
    return FD.scan_feed_payloads(_payloads(spark, root))


def parse_flat_feed(spark, root):
    return FD.parse_flat_feed(_payloads(spark, root))


def parse_rich_feed(spark, root):
    return FD.parse_rich_feed(_payloads(spark, root))


def parse_rejects(spark, root):
    """Quarantine rejected feed items, then return them."""
    return _write_and_read(spark, FD.parse_rejects(_payloads(spark, root)), "quarantine_items")


def scan_seed_catalog(spark, root):
    return FD.scan_seed_catalog(_payloads(spark, root)).drop("fetched_at")


def select_sources(spark, root):
    return FD.select_sources(_payloads(spark, root))


def stock_from_availability(spark, root):
    items = FD.feed_items(_payloads(spark, root), FD.RICH).where(F.col("_reject").isNull())
    availability = FD.J.text(FD.J.at(F.col("_item"), "$.availabilityStatus"))
    return items.select("payload_id", "position", availability.alias("availability"),
                        FD.C.stock_from_availability(availability).alias("in_stock"))


def compact_mapping(item, source):
    """A competitor that only sends id, title, price, category, stock status and brand."""
    def g(path):
        return FD.J.at(item, path)
    status = FD.J.text(g("$.availabilityStatus"))
    return {
        "source_id": FD.id_text(g("$.id")),
        "name": FD.J.text(g("$.title")),
        "price": FD.price_number(g("$.price")),
        "currency": F.lit(None).cast("string"),
        "category": FD.J.text(g("$.category")),
        "in_stock": FD.C.stock_from_availability(status),
        "description": F.lit(None).cast("string"),
        "image_url": F.lit(None).cast("string"),
        "attributes": F.to_json(F.struct(FD.J.text(g("$.brand")).alias("brand"))),
    }


def custom_feed(spark, root):
    """Load-ready rows from rich payloads read through a caller-defined mapping.

    Only the mapping is new; defaults, validation and transformation are the
    ones every feed uses.
    """
    spec = FD.FeedSpec("rich", "wrapped", compact_mapping)
    recs = FD.parse_feed(_payloads(spark, root), spec).select(
        F.col("payload_id").alias("batch_id"), F.col("position").cast("long").alias("seq"), "source",
        F.col("fetched_at").alias("scraped_at"), *FD.RECORD_COLUMNS)
    return Rec.transform(Rec.conform(recs))


def conform_records(spark, root):
    return Rec.conform_records(_records(spark, root))


def validate_records(spark, root):
    """Quarantine rejected records, then return every record's verdict."""
    verdicts = Rec.validate_records(_records(spark, root))
    rejected = _records(spark, root).join(verdicts.where("reject_reason IS NOT NULL"), Rec.RECORD_KEY)
    _write_and_read(spark, rejected.dropDuplicates(Rec.RECORD_KEY), "quarantine_records")
    return verdicts


def transform_records(spark, root):
    return Rec.transform_records(_records(spark, root))


def normalize_name(spark, root):
    return Rec.normalize_name(_records(spark, root))


def generate_sku(spark, root):
    return Rec.generate_sku(_records(spark, root))


def clean_price(spark, root):
    return Rec.clean_price(_records(spark, root))


def normalize_category(spark, root):
    return Rec.normalize_category(_records(spark, root))


def clean_attributes(spark, root):
    return Rec.clean_attributes_of(_records(spark, root))


# --- merges and loads ---------------------------------------------------------------

def new_lake(spark, root) -> Lake:
    """A fresh lake folder layered over the tables in ``root``."""
    session.json_settings(spark)
    return Lake(spark, session.new_output_dir(spark, "lake"), base=root)


def _batch(spark, root):
    return Rec.transform_records(_records(spark, root))


def ensure_competitors(spark, root):
    lake = new_lake(spark, root)
    table = M.ensure_competitors(lake.read("competitors"), M.feed_source_names(_payloads(spark, root)))
    lake.replace("competitors", table)
    return _one_per_name(table, ["base_url", "is_new"])


def _one_per_name(table: DataFrame, cols: list[str]) -> DataFrame:
    """One report row per name (the lowest id wins if a name repeats)."""
    first = F.min_by(F.struct(*cols), "id").alias("_r")
    return table.groupBy("name").agg(first).select("name", *[F.col("_r." + c).alias(c) for c in cols])


def ensure_categories(spark, root):
    lake = new_lake(spark, root)
    names = _batch(spark, root).select(F.col("category").alias("name"))
    table = M.ensure_categories(lake.read("categories"), names)
    lake.replace("categories", table)
    return _one_per_name(table, ["is_new"])


def upsert_competitors(spark, root):
    lake = new_lake(spark, root)
    names = M.feed_source_names(_payloads(spark, root))
    pairs = names.withColumn("base_url", M.stand_in_base_url(F.col("name")))
    table = M.upsert_competitors(lake.read("competitors"), pairs)
    lake.replace("competitors", table)
    return _one_per_name(table, ["base_url", "is_new"])


def _upsert(spark, root, mode):
    lake = new_lake(spark, root)
    batch, known = lake.stage("records", _batch(spark, root)), lake.read("products")
    catalog = M.upsert_catalog(known, lake.read("categories"), lake.read("competitors"), batch, mode, _slices(spark))
    staged = lake.stage("catalog", catalog)
    lake.replace("products", M.catalog_to_products(staged, *L.register_names(lake, batch), known))
    return staged.select(*M.CATALOG_COLUMNS)


def upsert_products(spark, root):
    return _upsert(spark, root, "shallow")


def upsert_products_patch(spark, root):
    return _upsert(spark, root, "patch")


def bulk_upsert_products(spark, root):
    return _upsert(spark, root, "bulk")


def append_prices(spark, root):
    return append_new_prices(new_lake(spark, root), _batch(spark, root), _slices(spark))


def append_new_prices(lake, batch, slice_rows):
    """Append the batch's new observations to the lake's history and return
    them. New products and competitors are stored first, so none is left out."""
    history = L.history_around(lake, batch)
    rows = lake.stage("append_prices", M.append_prices(history, lake.read("products"), lake.read("competitors"), batch))
    products, competitors = L.register_series(lake, batch, slice_rows)
    new = L.with_series_ids(rows, products, competitors)
    lake.append("price_history", new.withColumn("id", hashed_id(*L.PRICE_KEY)))
    return rows


def upsert_prices(spark, root):
    return upsert_batch_prices(new_lake(spark, root), _batch(spark, root), _slices(spark))


def upsert_batch_prices(lake, batch, slice_rows):
    """Store the batch's last price and stock state of each key, over the stored
    observations that share it, and return one row per key.

    Only the dates that the batch touches are rewritten.
    """
    history = L.history_around(lake, batch)
    known, names = lake.read("products"), lake.read("competitors")
    rows = lake.stage("upsert_prices", M.upsert_prices(history, known, names, batch))
    key = ["sku", "competitor_name", "scraped_at"]
    touched = M.stored_keys(history, known, names, batch).select(*key, "id").join(
        rows.select(*key, "price", "in_stock"), key).select("id", "price", "in_stock").dropDuplicates(["id"])
    changed = lake.stage("changed_prices", M.within_batch_time(history, batch).drop("price", "in_stock").join(touched, "id"))
    products, competitors = L.register_series(lake, batch, slice_rows)
    new = L.with_series_ids(rows.where("not existed"), products, competitors).withColumn("id", hashed_id(*L.PRICE_KEY))
    lake.change("price_history", changed, changed.unionByName(new.select(*changed.columns)))
    return rows


def catalog_history(spark, root):
    """Every state that the scraped records gave each SKU, from when until when."""
    return L.record_catalog_history(new_lake(spark, root), _batch(spark, root), _slices(spark))


def previous_observation(spark, root):
    return M.previous_observation(_ph(spark, root), _t(spark, root, "products"), _t(spark, root, "competitors"),
                                  _batch(spark, root), _slices(spark))


def patch_attributes(spark, root):
    lake = new_lake(spark, root)
    patched = lake.stage("patched", M.patch_attributes(_products(spark, root),
                                                       _t(spark, root, "attribute_patches"), _slices(spark)))
    products = _products(spark, root)
    updated = (products.join(patched.select("id", F.col("attributes").alias("_a"), F.col("updated_at").alias("_u")),
                             "id", "left")
               .withColumn("attributes", F.when(F.col("_u").isNotNull(), F.col("_a")).otherwise(F.col("attributes")))
               .withColumn("updated_at", F.coalesce("_u", "updated_at")))
    lake.replace("products", updated)
    return patched


def dedupe_price_history(spark, root):
    """Write the deduplicated history and the removed rows; return the kept rows."""
    lake = new_lake(spark, root)
    history = _ph(spark, root)
    kept = lake.stage("price_history_deduped", H.dedupe_price_history(history))
    lake.stage("price_history_removed", history.join(kept.select("id"), "id", "left_anti"))
    return kept


def load_batch(spark, root):
    result = L.load_records(new_lake(spark, root), _records(spark, root), _slices(spark))
    return L.per_source(result)


def load_stats(spark, root):
    result = L.load_records(new_lake(spark, root), _records(spark, root), _slices(spark))
    return L.per_batch(result)


def run_totals(spark, root):
    result = L.load_records(new_lake(spark, root), _records(spark, root), _slices(spark))
    return L.run_totals(L.per_source(result))


def ingest_feeds(spark, root):
    return L.ingest_feeds(new_lake(spark, root), _payloads(spark, root), _slices(spark))


#: Sources that a configured load takes unless told otherwise, with their base URLs.
CONFIGURED_SOURCES = {
    "Corvane Goods": "https://corvane.example",
    "Larkspur Supply": "https://larkspur.example",
    "Dunmore Direct": "https://dunmore.example",
    "Hollin Row": "https://hollinrow.example",
}


def ingest_configured_sources(spark, root):
    return L.ingest_configured_sources(new_lake(spark, root), _payloads(spark, root), CONFIGURED_SOURCES, _slices(spark))


def ingest_seed(spark, root):
    return L.ingest_seed(new_lake(spark, root), _payloads(spark, root), _slices(spark))


def run_ledger(spark, root):
    """Write the running and final ledger events of every payload; return the ledger."""
    lake = new_lake(spark, root)
    payloads = lake.stage("payloads", FD.distinct_payloads(_payloads(spark, root)))
    ledger = lake.stage("ledger", L.run_ledger(payloads, lake.read("competitors")))
    lake.append("run_events", L._ledger_events(ledger, lake.read("competitors"), final=False))
    lake.append("run_events", L._ledger_events(ledger, lake.read("competitors"), final=True))
    return ledger


# --- tables, audits and SQL ---------------------------------------------------------

def _stored(spark, root):
    return {name: _t(spark, root, name) for name in
            ("competitors", "categories", "products", "price_history", "price_alerts", "scrape_runs")}


def scan_tables(spark, root):
    return TB.scan_tables(spark, root)


def write_tables(spark, root):
    return TB.write_tables(_stored(spark, root), session.new_output_dir(spark, "tables"))


def audit_constraints(spark, root):
    return Q.audit_constraints(_stored(spark, root))


def cascade_delete(spark, root):
    """Delete the oldest product, the newest competitor and the first category."""
    t = _stored(spark, root)
    products = t["products"].agg(F.min("id").alias("id"))
    competitors = t["competitors"].agg(F.max("id").alias("id"))
    categories = t["categories"].agg(F.min("id").alias("id"))
    new, report = Q.cascade_delete(t, products, competitors, categories)
    target = session.new_output_dir(spark, "tables")
    TB.write_tables(new, target).count()
    return report


def adhoc_sql(spark, root):
    return SQL.adhoc_sql(spark, root, SQL.CATEGORY_PRICE_FLOOR, {"min_price": 10})


# --- streams ----------------------------------------------------------------------------

def stream_latest_prices(spark, root):
    """Run the latest-price stream over the landed price history."""
    return SL.stream_latest_prices(spark, TB.table_path(root, "price_history"),
                                   session.new_output_dir(spark, "stream_latest"))


def stream_alerts(spark, root):
    """Run the alert stream over the landed price history."""
    return SA.stream_alerts(spark, TB.table_path(root, "price_history"),
                            session.new_output_dir(spark, "stream_alerts"))


def stream_ingest(spark, root):
    """Run the feed ingest stream over the landed payloads into a fresh lake."""
    session.json_settings(spark)
    return SI.stream_ingest(spark, TB.table_path(root, "feed_payloads"), new_lake(spark, root), _slices(spark))
