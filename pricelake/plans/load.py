"""Load jobs: canonical records and landed feeds into the lake.

A load runs in this order, so that a stop at any point can simply be
rerun: quarantine rejects, register new competitors and categories, write
the merged catalog snapshot, stage the new price rows with their ids,
append the alerts they raise, append the price rows, and (for feeds) write
the run's final ledger event last. Keys are natural keys, so a rerun
stores no price or alert twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators import history as H
from pricelake.operators import merge as M
from pricelake.operators import series as S
from pricelake.operators import versions as V
from pricelake.operators.identity import LOWEST, hashed_id
from pricelake.plans.lake import Lake, tail_of
from pricelake.sources import feeds as FD
from pricelake.sources import records as Rec

KEYS = list(S.SERIES_KEYS)
PRICE_KEY = [*KEYS, "scraped_at"]
ALERT_KEY = ["product_id", "competitor_id", "created_at", "alert_type"]


@dataclass
class LoadResult:
    """Row-level outcome of one load, for counting."""

    valid: DataFrame      # transformed records: batch_id, seq, source, ...
    invalid: DataFrame    # batch_id, seq, source, reject_reason
    stored: DataFrame     # price rows stored: id, ..., batch_id, seq, source
    alerts: DataFrame     # alerts appended: observation_id, alert_type, ...


def history_around(lake: Lake, batch: DataFrame) -> DataFrame:
    """The stored history without folders of dates that the batch doesn't touch."""
    first, last = batch.agg(F.min("scraped_at"), F.max("scraped_at")).first()
    return lake.read("price_history", None if first is None else (first.date(), last.date()))


def judge_rows(history: DataFrame, new_rows: DataFrame, slice_rows: int,
               tail: DataFrame | None = None) -> DataFrame:
    """Newly stored rows, and loaded rows that now follow one of them, each with
    the row before it among all stored rows of its series.

    Returns the columns that ``alerts_from_steps`` needs, with ``_new`` for new
    rows and ``_prev_id`` null for the first row of a series.

    ``tail`` holds the newest stored row of every series. A touched series
    whose tail is older than its earliest new row takes the tail as that
    row's predecessor and needs nothing else from the history. Only series
    that receive late rows read the stored history: the newest stored row
    before the earliest new row, and stored rows from there on (a
    pushed-down time range). Without a tail, every touched series does so.
    """
    cols = ["id", "product_id", "competitor_id", "price", "in_stock", "scraped_at"]
    new = new_rows.select(*cols).withColumn("_new", F.lit(True))
    start = new.groupBy(*KEYS).agg(F.min("scraped_at").alias("_t0"))
    known = None
    late = start
    if tail is not None:
        with_tail = start.join(tail.select(*KEYS, F.struct("id", "price", "in_stock", "scraped_at").alias("_tail")),
                               KEYS, "left")
        in_order = F.col("_tail").isNull() | (F.col("_tail.scraped_at") < F.col("_t0"))
        known = (with_tail.where(in_order & F.col("_tail").isNotNull())
                 .select("_tail.id", *KEYS, "_tail.price", "_tail.in_stock", "_tail.scraped_at"))
        late = with_tail.where(~in_order).select(*KEYS, "_t0")
    parts = [known] if known is not None else []
    earliest = late.agg(F.min("_t0")).collect()[0][0]
    if earliest is not None:
        touched = history.select(*cols).join(late, KEYS)
        before = (touched.where(F.col("scraped_at") < F.col("_t0"))
                  .groupBy(*KEYS).agg(F.max(F.struct("scraped_at", "id", "price", "in_stock")).alias("_b"))
                  .select("_b.id", *KEYS, "_b.price", "_b.in_stock", "_b.scraped_at"))
        after = (history.where(F.col("scraped_at") >= H.C.wall_clock(earliest)).select(*cols).join(late, KEYS)
                 .where(F.col("scraped_at") >= F.col("_t0")).select(*cols))
        parts += [before, after]
    rows = new
    for p in parts:
        rows = rows.unionByName(p.withColumn("_new", F.lit(False)))
    w = S.series_window(KEYS, H.ORDER)
    flagged = rows.withColumn("_stock", H.C.stock_flag("in_stock"))
    stepped = S.with_context(flagged, KEYS, H.ORDER, 1, 0, slice_rows).select(
        "*", F.lag("price").over(w).alias("previous_price"), F.lag("_stock").over(w).alias("_prev_stock"),
        F.lag("_new").over(w).alias("_prev_new"), F.lag("id").over(w).alias("_prev_id"))
    follows = (F.col("id") >= LOWEST) & F.coalesce("_prev_new", F.lit(False))
    return S.own_rows(stepped).where(F.col("_new") | follows)


def store_alerts(lake: Lake, judged: DataFrame, limits: tuple[float, float]) -> DataFrame:
    """Store the alerts that judged rows raise, in place of those that an earlier
    load raised for them; return the alerts of the new rows."""
    judged = lake.stage("judged", judged)
    alerts = lake.stage("new_alerts", H.alerts_from_steps(judged.where("_prev_id is not null"), *limits)
                        .withColumn("id", hashed_id(*ALERT_KEY)))
    own = M.within_batch_time(lake.appended("price_alerts"), judged, "created_at")
    stale = lake.stage("stale_alerts", own.join(judged.select(*KEYS, F.col("scraped_at").alias("created_at")),
                                                [*KEYS, "created_at"], "left_semi"))
    if stale.isEmpty():
        lake.append("price_alerts", alerts)
    else:
        lake.change("price_alerts", stale, alerts)
    return alerts.join(judged.where("_new").select(F.col("id").alias("observation_id")), "observation_id", "left_semi")


def register_names(lake: Lake, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the batch's new categories and competitors; return both tables."""
    names = batch.groupBy(F.col("source").alias("name")).agg(F.min("scraped_at").alias("first_seen"))
    competitors = lake.replace("competitors", M.ensure_competitors(lake.read("competitors"), names))
    categories = lake.replace("categories",
                              M.ensure_categories(lake.read("categories"), batch.select(F.col("category").alias("name"))))
    return categories, competitors


def register_series(lake: Lake, batch: DataFrame, slice_rows: int) -> tuple[DataFrame, DataFrame]:
    """Store the products and competitors that a price batch names and the lake
    lacks, leaving known products alone; return both tables."""
    categories, competitors = register_names(lake, batch)
    known = lake.read("products", marks=True)
    new = batch.join(known.select("sku"), "sku", "left_anti")
    catalog = M.upsert_catalog(known, categories, competitors, new, "shallow", slice_rows)
    return lake.replace("products", M.catalog_to_products(catalog, categories, competitors, known)), competitors


def with_series_ids(rows: DataFrame, products: DataFrame, competitors: DataFrame) -> DataFrame:
    """Add product_id and competitor_id to rows of sku and competitor_name."""
    by_sku = products.groupBy("sku").agg(F.min("id").alias("product_id"))
    by_name = competitors.groupBy(F.col("name").alias("competitor_name")).agg(F.min("id").alias("competitor_id"))
    return rows.join(by_sku, "sku").join(by_name, "competitor_name")


def distinct_judged(records: DataFrame) -> DataFrame:
    """Conformed and judged records, one of each set of equal ones.

    They are cleaned first and compared with a hash of what they were, because
    the texts that cleaning drops are most of a record.
    """
    raw = records.select(*Rec.CONFORMED_COLUMNS)
    judged = Rec.judged(Rec.conform(raw.withColumn("_raw", F.xxhash64(*raw.columns))), "_raw")
    return judged.distinct().drop("_raw")


def load_records(lake: Lake, records: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS,
                 limits: tuple[float, float] = H.ALERT_LIMITS) -> LoadResult:
    """Load canonical records (``batch_id, seq, source, scraped_at`` plus the
    record fields) into the lake.

    ``limits`` are the percentages from which a drop and a rise in price raise
    an alert.
    """
    # Parsing and cleaning run once, and records are written once; every later step reads the staged rows.
    judged = lake.stage("records", distinct_judged(records))
    invalid = judged.where("reject_reason is not null").select(*Rec.RECORD_KEY, "source", "scraped_at", "reject_reason")
    valid = judged.where("reject_reason is null").drop("reject_reason")
    seen = lake.read("quarantine_records").select(*Rec.RECORD_KEY, "source")
    lake.append("quarantine_records", invalid.join(seen, [*Rec.RECORD_KEY, "source"], "left_anti"))

    categories, competitors = register_names(lake, valid)
    known = lake.read("products", marks=True)
    catalog = M.upsert_catalog(known, categories, competitors, valid, "shallow", slice_rows)
    products = lake.replace("products", M.catalog_to_products(catalog, categories, competitors, known))

    history = lake.read("price_history")
    fresh = M.append_prices(history_around(lake, valid), products, competitors, valid)
    ids = with_series_ids(fresh, products, competitors)
    stored = lake.stage("new_prices", ids.withColumn("id", hashed_id(*PRICE_KEY)).withColumnRenamed("competitor_name", "source"))

    if not lake.has_snapshot("series_tail"):
        lake.replace("series_tail", tail_of(history))
    alerts = store_alerts(lake, judge_rows(history, stored, slice_rows, lake.read("series_tail")), limits)
    lake.append("price_history", stored)
    return LoadResult(valid=valid, invalid=invalid, stored=stored, alerts=alerts)


def record_catalog_history(lake: Lake, records: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Apply transformed records to the lake's catalog history; return all versions.

    Closed versions are appended, by the date that closed them, and only the
    current ones are written anew. Later runs bring later records. A run that
    stopped halfway can be repeated.
    """
    current = lake.read("catalog_current")
    versions = lake.stage("versions", V.next_versions(current, records, slice_rows))
    closed = versions.where("not is_current")
    first, last = closed.agg(F.min("valid_to"), F.max("valid_to")).first()
    if first is not None:
        known = lake.read("catalog_closed", (first.date(), last.date()))
        lake.append("catalog_closed", closed.join(known, ["sku", "valid_from"], "left_anti"))
    current = lake.replace("catalog_current", versions.where("is_current"))
    return lake.read("catalog_closed").unionByName(current)


def _counts(result: LoadResult, by: list[str]) -> DataFrame:
    """Per-group counts of a load: loaded, stored, alerts, errors, skipped."""
    alerts = result.alerts.join(result.stored.select(F.col("id").alias("observation_id"), *by), "observation_id")
    parts = [
        result.valid.groupBy(*by).agg(F.count(F.lit(1)).alias("products_loaded")),
        result.stored.groupBy(*by).agg(F.count(F.lit(1)).alias("prices_recorded")),
        alerts.groupBy(*by).agg(F.count(F.lit(1)).alias("alerts_generated")),
        result.invalid.groupBy(*by).agg(F.count(F.lit(1)).alias("skipped")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, by, "full")
    return out.select(*by, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                             ("products_loaded", "prices_recorded", "alerts_generated")],
                      F.lit(0).cast("long").alias("errors"), F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"))


def per_source(result: LoadResult) -> DataFrame:
    return _counts(result, ["source"])


def per_batch(result: LoadResult) -> DataFrame:
    counts = _counts(result, ["batch_id"])
    sources = (result.valid.select("batch_id", "source").unionByName(result.invalid.select("batch_id", "source"))
               .groupBy("batch_id").agg(F.min("source").alias("source")))
    return counts.join(sources, "batch_id", "left").select(
        "batch_id", "source", "products_loaded", "prices_recorded", "alerts_generated", "errors", "skipped")


def run_totals(by_source: DataFrame) -> DataFrame:
    return by_source.agg(
        F.count(F.lit(1)).alias("sources_processed"), F.sum("products_loaded").cast("long").alias("total_products"),
        F.sum("prices_recorded").cast("long").alias("total_prices"),
        F.sum("alerts_generated").cast("long").alias("total_alerts"),
        F.sum("errors").cast("long").alias("total_errors")).na.fill(0)


# --- landed feeds ----------------------------------------------------------------------

def run_id(payload_id) -> F.Column:
    """A run's id: a hash of its payload id, so a rerun reuses it."""
    return (F.xxhash64(F.lit("run"), payload_id).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 40)).cast("long")


def run_ledger(payloads: DataFrame, competitors: DataFrame, specs=FD.BUILT_IN) -> DataFrame:
    """One ledger row per distinct non-seed payload: completed with the
    number of items that parse, or failed with 0 and a message."""
    status = FD.payload_status(payloads, specs)
    parsed = None
    for s in specs:
        counted = FD.parse_feed(payloads, s).groupBy("payload_id").agg(F.count(F.lit(1)).alias("_n"))
        parsed = counted if parsed is None else parsed.unionByName(counted)
    failed = F.col("error_message").isNotNull()
    return (status.join(parsed, "payload_id", "left")
            .select("payload_id", F.col("source").alias("competitor_name"), F.col("fetched_at").alias("started_at"),
                    F.when(failed, F.lit("failed")).otherwise(F.lit("completed")).alias("status"),
                    F.when(failed, F.lit(0)).otherwise(F.coalesce("_n", F.lit(0))).cast("int").alias("products_scraped"),
                    "error_message"))


def _ledger_events(ledger: DataFrame, competitors: DataFrame, final: bool) -> DataFrame:
    comp = competitors.select(F.col("name").alias("competitor_name"), F.col("id").alias("competitor_id"))
    base = ledger.join(comp, "competitor_name", "left").select(run_id(F.col("payload_id")).alias("id"),
                                                               "competitor_id", "started_at", "status",
                                                               "products_scraped", "error_message")
    if not final:
        return base.select("id", "competitor_id", "started_at", F.lit(None).cast("timestamp_ntz").alias("completed_at"),
                           F.lit(0).alias("products_scraped"), F.lit("running").alias("status"),
                           F.lit(None).cast("string").alias("error_message"), F.lit(0).alias("event_order"))
    return base.select("id", "competitor_id", "started_at", F.col("started_at").alias("completed_at"),
                       "products_scraped", "status", "error_message", F.lit(1).alias("event_order"))


def feed_records(payloads: DataFrame, specs=FD.BUILT_IN) -> DataFrame:
    """Canonical records of every accepted item: batch = payload, seq = position."""
    out = None
    for s in specs:
        recs = FD.parse_feed(payloads, s).select(
            F.col("payload_id").alias("batch_id"), F.col("position").cast("long").alias("seq"), "source",
            F.col("fetched_at").alias("scraped_at"), *FD.RECORD_COLUMNS)
        out = recs if out is None else out.unionByName(recs)
    return out


def ingest_feeds(lake: Lake, payloads: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS,
                 specs=FD.BUILT_IN, sources: Sequence[str] | None = None,
                 limits: tuple[float, float] = H.ALERT_LIMITS) -> DataFrame:
    """Load every non-seed payload as one run of its source; per-source counts.

    ``sources`` restricts the load to payloads of these names. ``limits`` are
    the percentages from which a drop and a rise in price raise an alert.
    """
    payloads = FD.distinct_payloads(FD.from_sources(payloads, sources)).where(~F.col("feed").eqNullSafe("seed"))
    payloads = lake.stage("payloads", payloads)
    ledger = lake.stage("ledger", run_ledger(payloads, lake.read("competitors"), specs))
    lake.append("run_events", _ledger_events(ledger, lake.read("competitors"), final=False))
    lake.replace("competitors", M.ensure_competitors(lake.read("competitors"), M.feed_source_names(payloads)))
    rejects = lake.stage("rejects", FD.load_rejects(payloads, specs))
    seen = lake.read("quarantine_items").select("payload_id", "position")
    lake.append("quarantine_items", rejects.join(seen, ["payload_id", "position"], "left_anti"))
    result = load_records(lake, feed_records(payloads, specs), slice_rows, limits)
    lake.append("run_events", _ledger_events(ledger, lake.read("competitors"), final=True))
    runs = (ledger.groupBy(F.col("competitor_name").alias("source"))
            .agg(F.count(F.lit(1)).alias("payloads"),
                 F.count_if(F.col("status") == "failed").alias("failed_runs")))
    errors = rejects.groupBy("source").agg(F.count(F.lit(1)).alias("_errors"))
    counts = per_source(result).drop("errors")
    return (runs.join(counts, "source", "left").join(errors, "source", "left")
            .select("source", "payloads", "failed_runs",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                      ("products_loaded", "prices_recorded", "alerts_generated")],
                    F.coalesce("_errors", F.lit(0)).cast("long").alias("errors"),
                    F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped")))


def ingest_configured_sources(lake: Lake, payloads: DataFrame, sources: dict[str, str],
                              slice_rows: int = S.DEFAULT_SLICE_ROWS, drop_pct: float = 5.0,
                              increase_pct: float = 10.0) -> DataFrame:
    """Load only the payloads of configured sources, as if no others had landed.

    ``sources`` maps names to base URLs. A name that the lake doesn't know is
    stored with its URL first, even if all its runs fail; known competitors keep
    theirs. Returns the counts of ``ingest_feeds`` with each source's stored URL.
    """
    urls = lake.spark.createDataFrame(list(sources.items()), "name string, listed_url string")
    landed = M.feed_source_names(FD.from_sources(payloads, list(sources))).join(urls, "name")
    lake.replace("competitors", M.register_names(lake.read("competitors"), landed, {
        "created_at": F.col("first_seen"), "base_url": F.col("listed_url")}))
    counts = ingest_feeds(lake, payloads, slice_rows, sources=list(sources), limits=(-drop_pct, increase_pct))
    stored = lake.read("competitors").groupBy(F.col("name").alias("source")).agg(F.min_by("base_url", "id").alias("base_url"))
    return counts.join(stored, "source").select("source", "base_url", *[c for c in counts.columns if c != "source"])


def ingest_seed(lake: Lake, payloads: DataFrame, slice_rows: int = S.DEFAULT_SLICE_ROWS) -> DataFrame:
    """Load seed documents (no ledger rows) and return the totals."""
    docs = lake.stage("seed_status", FD.seed_document_status(payloads))
    recs = FD.scan_seed_catalog(payloads).select(
        F.col("payload_id").alias("batch_id"), F.col("position").cast("long").alias("seq"), "source",
        F.col("fetched_at").alias("scraped_at"), *FD.RECORD_COLUMNS)
    result = load_records(lake, recs, slice_rows)
    counts = per_source(result)
    k = F.lit(1).alias("_k")
    doc_counts = docs.agg(F.count(F.lit(1)).alias("documents"), F.count_if(~F.col("ok")).alias("failed_documents"))
    names = docs.select(F.explode("sources").alias("name")).agg(F.count_distinct("name").alias("sources_processed"))
    totals = counts.agg(F.sum("products_loaded").alias("total_products"), F.sum("prices_recorded").alias("total_prices"),
                        F.sum("alerts_generated").alias("total_alerts"), F.sum("skipped").alias("total_skipped"))
    return (doc_counts.select("*", k).join(names.select("*", k), "_k").join(totals.select("*", k), "_k")
            .select("documents", "failed_documents", "sources_processed",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                      ("total_products", "total_prices", "total_alerts", "total_skipped")]))

