"""Column operators for names, SKUs, prices, categories, stock and calendars.

Each function takes and returns a ``Column`` and uses only built-in Spark
functions, so it runs inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.schemas import MONEY, PCT

# Characters treated as whitespace when names and labels are cleaned: every
# Unicode White_Space character (tab, newline, vertical tab, form feed,
# carriage return, space, next line, no-break space, the U+2000 block,
# line and paragraph separators, narrow and ideographic spaces) plus the
# file, group, record and unit separators U+001C to U+001F.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = "(?U)" + WHITESPACE_CLASS + "+"
_WS_EDGES = "(?U)^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"
_BLANK = "(?U)^" + WHITESPACE_CLASS + "*$"

# Alert thresholds on the rounded percent change; both are inclusive.
PRICE_DROP_PCT = -5.0
PRICE_INCREASE_PCT = 10.0

# Largest amount a decimal(10,2) money column holds.
MAX_MONEY = 99999999.99


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def is_blank(c) -> Column:
    """True for '' or a string of Unicode whitespace only; null stays null."""
    return F.regexp_like(_col(c), F.lit(_BLANK))


def wall_clock(value) -> Column:
    """A literal timestamp without time zone from a collected one, whatever
    time zone the driver runs in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def normalize_name(c) -> Column:
    """Trim and collapse every inner run of Unicode whitespace to one space."""
    return F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))


def generate_sku(competitor, source_id) -> Column:
    """First three characters of the upper-cased competitor name, '-', the id."""
    return F.concat(F.substring(F.upper(_col(competitor)), 1, 3), F.lit("-"), _col(source_id))


def round_exact(c, scale: int = 2) -> Column:
    """Round a double to ``scale`` places from its exact binary value, ties to even.

    ``cast(double as decimal)`` goes through the shortest decimal string
    (so 2.675 would round up); ``format_number`` with a pattern rounds the
    exact binary value half-even, which is what stored prices and percents
    need. The result is decimal text; NaN and infinities give non-numeric text.
    """
    pattern = "0." + "0" * scale if scale else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern))


def to_money(c) -> Column:
    """A double as decimal(10,2) by exact half-even rounding; null if it overflows."""
    return round_exact(c).try_cast(MONEY)


def clean_price(c) -> Column:
    """Null or negative prices become 0.00; others round to cents.

    NaN, infinity and values that round above 99999999.99 give null.
    """
    p = _col(c)
    return (F.when(p.isNull() | (p < 0), F.lit(0).cast(MONEY))
            .when(F.isnan(p) | (F.abs(p) == float("inf")), F.lit(None).cast(MONEY))
            .otherwise(round_exact(p).try_cast(MONEY)))


def usable_price(c) -> Column:
    """True when a double is a finite, non-negative price that fits in decimal(10,2)."""
    p = _col(c)
    return (p.isNotNull() & ~F.isnan(p) & (F.abs(p) != float("inf")) & (p >= 0)
            & round_exact(p).try_cast(MONEY).isNotNull())


def title_letter_runs(c) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Any non-letter (digit, apostrophe, space) ends a run, so "men's" gives
    "Men'S" and "3d" gives "3D".
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    titled = F.transform(
        pieces,
        lambda s: F.when(F.regexp_like(s, F.lit(r"^\p{L}")),
                         F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30))))
        .otherwise(s))
    return F.array_join(titled, "")


def normalize_category(c) -> Column:
    """Null or '' gives 'Uncategorized'; otherwise strip, turn '-' and '_' into
    spaces and title-case each run of letters. A blank label gives ''."""
    raw = _col(c)
    cleaned = title_letter_runs(F.translate(strip_ws(raw), "-_", "  "))
    return F.when(raw.isNull() | (raw == ""), F.lit("Uncategorized")).otherwise(cleaned)


def stock_from_availability(c) -> Column:
    """In stock when the status is absent, or exactly 'in stock' or 'low stock'
    after lower-casing (no trimming)."""
    s = _col(c)
    return F.when(s.isNull(), F.lit(True)).otherwise(F.lower(s).isin("in stock", "low stock"))


def pct_change(old, new) -> Column:
    """((new - old) / old) * 100 in doubles, rounded half-even from the exact value."""
    o = _col(old).cast("double")
    n = _col(new).cast("double")
    return round_exact(((n - o) / o) * F.lit(100.0)).try_cast(PCT)


def price_alert_type(pct: Column, drop_pct: float = PRICE_DROP_PCT,
                     increase_pct: float = PRICE_INCREASE_PCT) -> Column:
    """'price_drop' at or below ``drop_pct``, 'price_increase' at or above
    ``increase_pct``, else null. Applied to the rounded percent."""
    return (F.when(pct <= F.lit(drop_pct), F.lit("price_drop"))
            .when(pct >= F.lit(increase_pct), F.lit("price_increase")))


def price_change(old, new, drop_pct: float = PRICE_DROP_PCT,
                 increase_pct: float = PRICE_INCREASE_PCT) -> Column:
    """Struct of ``delta``, ``pct_change`` and ``alert_type`` for one step.

    A null or zero old price gives delta 0, pct 0 and no alert.
    """
    o, n = _col(old), _col(new)
    no_base = o.isNull() | (o == 0)
    pct = pct_change(o, n)
    return F.struct(
        F.when(no_base, F.lit(0).cast("decimal(11,2)")).otherwise((n - o).cast("decimal(11,2)")).alias("delta"),
        F.when(no_base, F.lit(0).cast(PCT)).otherwise(pct).alias("pct_change"),
        F.when(no_base, F.lit(None).cast("string")).otherwise(price_alert_type(pct, drop_pct, increase_pct))
        .alias("alert_type"),
    )


def stock_change(was_in_stock, is_in_stock) -> Column:
    """'out_of_stock' for true then false, 'back_in_stock' for false then true."""
    w, i = _col(was_in_stock), _col(is_in_stock)
    return (F.when(w & ~i, F.lit("out_of_stock"))
            .when(~w & i, F.lit("back_in_stock")))


def stock_flag(c) -> Column:
    """A stored in_stock flag with the column default applied: null counts as true."""
    return F.coalesce(_col(c), F.lit(True))


def scrape_date(c) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(c))


def sunday_week(d) -> Column:
    """yyyyww key of the Sunday-start week holding date ``d``.

    The week belongs to the year of its Sunday, so 2024-12-31 and
    2025-01-01 share week 202452.
    """
    day = _col(d)
    sunday = F.date_sub(day, F.dayofweek(day) - 1)
    return (F.year(sunday) * 100 + F.floor((F.dayofyear(sunday) - 1) / 7) + 1).cast("int")
