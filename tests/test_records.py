"""Record cleaning against plain-Python versions of the same rules."""

import decimal
import json
import math

import pytest

from pricelake.sources import records as Rec
from pricelake.sources.tables import read_table

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def py_name(s):
    return None if s is None else " ".join(s.split())


def py_price(p):
    if p is None or p < 0:
        return decimal.Decimal("0.00")
    if math.isnan(p) or math.isinf(p):
        return None
    d = decimal.Decimal(p).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_EVEN)
    return d if d <= decimal.Decimal("99999999.99") else None


def py_category(c):
    if c is None or c == "":
        return "Uncategorized"
    s = c.strip(WS).replace("-", " ").replace("_", " ")
    out, run = [], ""
    for ch in s + "\0":
        if ch.isalpha():
            run += ch
            continue
        if run:
            out.append(run[0].upper() + run[1:].lower())
            run = ""
        if ch != "\0":
            out.append(ch)
    return "".join(out)


def py_sku(source, source_id):
    if source is None or source_id is None:
        return None
    return source.upper()[:3] + "-" + source_id


def py_attrs(text, description):
    try:
        doc = json.loads(text) if text is not None else {}
    except ValueError:
        doc = {}
    if not isinstance(doc, dict):
        doc = {}
    out = {k: v for k, v in doc.items()
           if not (v is None or (isinstance(v, str) and v.strip(WS) == "") or v == [])}
    if description:
        out["description_length"] = len(description)
    return out


@pytest.fixture(params=["sf01", "odd"])
def records(spark, request):
    return read_table(spark, request.getfixturevalue(request.param), "scraped_records")


def _by_key(df, col):
    return {(r.batch_id, r.seq): r[col] for r in df.collect()}


def test_column_rules(records):
    rows = {(r.batch_id, r.seq): r for r in Rec.distinct_records(records).collect()}
    names = _by_key(Rec.normalize_name(records), "name_clean")
    prices = _by_key(Rec.clean_price(records), "price_clean")
    cats = _by_key(Rec.normalize_category(records), "category_clean")
    skus = _by_key(Rec.generate_sku(records), "sku")
    attrs = _by_key(Rec.clean_attributes_of(records), "attributes_json")
    for key, r in rows.items():
        assert names[key] == py_name(r.name), key
        assert prices[key] == py_price(r.price), (key, r.price)
        assert cats[key] == py_category(r.category), (key, r.category)
        assert skus[key] == py_sku(r.source, r.source_id), key
        assert json.loads(attrs[key]) == py_attrs(r.attributes, r.description), key


def test_validate_and_transform(records):
    rows = {(r.batch_id, r.seq): r for r in Rec.distinct_records(records).collect()}

    def reason(r):
        if r.name is None or r.name.strip(WS) == "":
            return "blank_name"
        p = r.price
        if p is None or math.isnan(p) or math.isinf(p) or p < 0 or p > 99999999.99:
            return "bad_price"
        return None

    got = _by_key(Rec.validate_records(records), "reject_reason")
    assert got == {k: reason(r) for k, r in rows.items()}
    out = {(r.batch_id, r.seq): r for r in Rec.transform_records(records).collect()}
    assert set(out) == {k for k, r in rows.items() if reason(r) is None}
    for key, t in out.items():
        r = rows[key]
        assert t.currency == (r.currency if r.currency else "USD")
        assert t.in_stock == (True if r.in_stock is None else r.in_stock)
        assert t.category == py_category(r.category if r.category is not None else "")


def test_conform_defaults(records):
    out = Rec.conform_records(records)
    assert out.where("currency IS NULL OR in_stock IS NULL OR category IS NULL OR description IS NULL "
                     "OR image_url IS NULL OR attributes IS NULL").count() == 0
    assert out.count() == Rec.distinct_records(records).count()


def test_fixture_cases(spark):
    # Made-up records exercising the documented edge cases.
    rows = [(1, 1, "FakeStore", "42", "  Padded\tName  ", 19.999, "", "home_garden", None, None, None, None),
            (1, 2, "AB", "99", "  ", 5.0, None, None, None, None, None, None),
            (1, 3, "Ox", "7", "Zero", 0.0, "EUR", "men's-clothing", False, "abc", "", '{"d": 0, "e": []}'),
            (1, 4, "Ox", "8", "NaN price", float("nan"), None, "3d tv", None, None, None, None)]
    df = spark.createDataFrame(rows, "batch_id long, seq long, source string, source_id string, name string, "
                                     "price double, currency string, category string, in_stock boolean, "
                                     "description string, image_url string, attributes string")
    df = df.withColumn("scraped_at", df.batch_id.cast("timestamp").cast("timestamp_ntz"))
    out = {r.seq: r for r in Rec.transform_records(df).collect()}
    assert sorted(out) == [1, 3]
    assert out[1].sku == "FAK-42" and out[1].name == "Padded Name" and str(out[1].price) == "20.00"
    assert out[1].currency == "USD" and out[1].category == "Home Garden" and out[1].in_stock is True
    assert out[3].category == "Men'S Clothing" and out[3].currency == "EUR" and str(out[3].price) == "0.00"
    assert json.loads(out[3].attributes_json) == {"d": 0, "description_length": 3}
    reasons = {r.seq: r.reject_reason for r in Rec.validate_records(df).collect()}
    assert reasons == {1: None, 2: "blank_name", 3: None, 4: "bad_price"}
