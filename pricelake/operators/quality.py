"""Schema rules checked after the fact, and deletes with their cascades.

Parquet tables enforce no keys, so the rules a database would enforce on
write are reported here instead: one row per offending row and rule.
Uniqueness is checked with aggregates joined back (no window over a
repeated value), so a value shared by a huge number of rows is still split
across tasks by the aggregate's partial step and AQE's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_TYPES = ("price_drop", "price_increase", "back_in_stock", "out_of_stock")
RUN_STATES = ("running", "completed", "failed")

# Column length limits, in characters: (table, column, limit).
LENGTH_LIMITS = (
    ("competitors", "name", 100), ("categories", "name", 100), ("products", "sku", 100),
    ("products", "name", 255), ("price_history", "currency", 3), ("competitors", "base_url", 255),
)
NOT_NULL = (
    ("competitors", "name"), ("categories", "name"), ("products", "sku"), ("products", "name"),
    ("price_history", "product_id"), ("price_history", "competitor_id"), ("price_history", "price"),
    ("price_alerts", "product_id"), ("price_alerts", "alert_type"), ("scrape_runs", "status"),
)
UNIQUE = (
    ("competitors", ["name"]), ("categories", ["name"]), ("products", ["sku"]),
    ("price_history", ["product_id", "competitor_id", "scraped_at"]),
)
FOREIGN_KEYS = (
    ("products", "category_id", "categories"), ("products", "source_competitor_id", "competitors"),
    ("price_history", "product_id", "products"), ("price_history", "competitor_id", "competitors"),
    ("price_alerts", "product_id", "products"), ("price_alerts", "competitor_id", "competitors"),
    ("scrape_runs", "competitor_id", "competitors"),
)


def _report(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col("id").cast("string").alias("row_key"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row that breaks a key, not-null, enum, length or foreign-key rule."""
    parts = []
    for name, df in tables.items():
        repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(_report(repeated, name, "unique:id"))
    for name, cols in UNIQUE:
        df = tables[name]
        keep = df.groupBy(*cols).agg(F.min("id").alias("_keep"), F.count(F.lit(1)).alias("_n")) \
            .where(F.col("_n") > 1)
        offenders = df.join(keep, cols).where(~F.col("id").eqNullSafe(F.col("_keep")))
        parts.append(_report(offenders, name, "unique:" + ",".join(cols)))
    # Rules that a row breaks by itself are all judged in one scan of its table.
    rules = [(name, "not_null:" + col, F.col(col).isNull()) for name, col in NOT_NULL]
    rules += [(name, "length:" + col, F.length(col) > limit) for name, col, limit in LENGTH_LIMITS]
    rules += [("price_alerts", "enum:alert_type", ~F.col("alert_type").isin(*ALERT_TYPES)),
              ("scrape_runs", "enum:status", ~F.col("status").isin(*RUN_STATES))]
    for name in tables:
        broken = [F.when(condition, F.lit(rule)) for table, rule, condition in rules if table == name]
        if broken:
            parts.append(tables[name].select(F.lit(name).alias("table_name"), F.explode(F.array_compact(F.array(*broken))).alias("rule"),
                                             F.col("id").cast("string").alias("row_key")))
    for name, col, target in FOREIGN_KEYS:
        known = tables[target].select(F.col("id").alias(col)).distinct()
        missing = tables[name].where(F.col(col).isNotNull()).join(known, col, "left_anti")
        parts.append(_report(missing, name, "fk:" + col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(tables: dict[str, DataFrame], product_ids: DataFrame, competitor_ids: DataFrame,
                   category_ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete products, competitors and categories (frames with an ``id``
    column) and apply the schema's cascade and set-null rules.

    Returns the new tables and, per table, ``rows_before, rows_after,
    values_nulled``.
    """
    gone_p = product_ids.select(F.col("id").alias("_gone")).distinct()
    gone_c = competitor_ids.select(F.col("id").alias("_gone")).distinct()
    gone_k = category_ids.select(F.col("id").alias("_gone")).distinct()

    def drop(df, col, gone):
        return df.join(gone, df[col] == gone["_gone"], "left_anti")

    def nulled(df, col, gone):
        marked = df.join(gone.withColumn("_hit", F.lit(True)), df[col] == gone["_gone"], "left").drop("_gone")
        return (marked.withColumn(col, F.when(F.col("_hit").isNull(), F.col(col)))
                .withColumn("_nulled", F.coalesce(F.col("_hit"), F.lit(False)).cast("int")).drop("_hit"))

    t = tables
    products = drop(t["products"], "id", gone_p)
    products = nulled(products, "category_id", gone_k).withColumnRenamed("_nulled", "_n1")
    products = nulled(products, "source_competitor_id", gone_c).withColumnRenamed("_nulled", "_n2")
    products = products.withColumn("_nulled", F.col("_n1") + F.col("_n2")).drop("_n1", "_n2")
    runs = nulled(t["scrape_runs"], "competitor_id", gone_c)
    new = {
        "competitors": drop(t["competitors"], "id", gone_c).withColumn("_nulled", F.lit(0)),
        "categories": drop(t["categories"], "id", gone_k).withColumn("_nulled", F.lit(0)),
        "products": products,
        "price_history": drop(drop(t["price_history"], "product_id", gone_p), "competitor_id", gone_c)
        .withColumn("_nulled", F.lit(0)),
        "price_alerts": drop(t["price_alerts"], "product_id", gone_p).withColumn("_nulled", F.lit(0)),
        "scrape_runs": runs,
    }
    report = None
    for name, df in new.items():
        before = t[name].agg(F.count(F.lit(1)).alias("rows_before")).withColumn("_k", F.lit(1))
        after = df.agg(F.count(F.lit(1)).alias("rows_after"),
                       F.coalesce(F.sum("_nulled"), F.lit(0)).cast("long").alias("values_nulled")) \
            .withColumn("_k", F.lit(1))
        row = before.join(after, "_k").select(F.lit(name).alias("table_name"), "rows_before", "rows_after",
                                              "values_nulled")
        report = row if report is None else report.unionByName(row)
    return {k: v.drop("_nulled") for k, v in new.items()}, report


def _audit_sql() -> str:
    parts = []
    for name in ("competitors", "categories", "products", "price_history", "price_alerts", "scrape_runs"):
        parts.append(f"SELECT '{name}' AS table_name, 'unique:id' AS rule, CAST(id AS VARCHAR) AS row_key "
                     f"FROM {name} GROUP BY id HAVING count(*) > 1")
    for name, cols in UNIQUE:
        on = " AND ".join(f"t.{c} = k.{c}" for c in cols)
        c = ", ".join(cols)
        parts.append(f"SELECT '{name}', 'unique:{','.join(cols)}', CAST(t.id AS VARCHAR) FROM {name} t "
                     f"JOIN (SELECT {c}, min(id) AS keep FROM {name} GROUP BY {c} HAVING count(*) > 1) k "
                     f"ON {on} WHERE t.id IS DISTINCT FROM k.keep")
    for name, col in NOT_NULL:
        parts.append(f"SELECT '{name}', 'not_null:{col}', CAST(id AS VARCHAR) FROM {name} WHERE {col} IS NULL")
    types = ", ".join(f"'{a}'" for a in ALERT_TYPES)
    states = ", ".join(f"'{s}'" for s in RUN_STATES)
    parts.append("SELECT 'price_alerts', 'enum:alert_type', CAST(id AS VARCHAR) FROM price_alerts "
                 f"WHERE alert_type NOT IN ({types})")
    parts.append(f"SELECT 'scrape_runs', 'enum:status', CAST(id AS VARCHAR) FROM scrape_runs WHERE status NOT IN ({states})")
    for name, col, limit in LENGTH_LIMITS:
        parts.append(f"SELECT '{name}', 'length:{col}', CAST(id AS VARCHAR) FROM {name} WHERE length({col}) > {limit}")
    for name, col, target in FOREIGN_KEYS:
        parts.append(f"SELECT '{name}', 'fk:{col}', CAST(id AS VARCHAR) FROM {name} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


AUDIT_CONSTRAINTS_SQL = _audit_sql()
