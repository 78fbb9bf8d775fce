"""JSON attribute queries against a plain-Python walk of the same documents."""

import decimal
import json
import math
from fnmatch import fnmatchcase

import pytest

from pricelake.operators import attributes as X
from pricelake.sources.tables import read_table


@pytest.fixture(params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def products(spark, root):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, root, "products")


def _docs(products):
    out = []
    for r in products.select("id", "sku", "name", "attributes").collect():
        try:
            doc = json.loads(r.attributes, parse_float=decimal.Decimal) if r.attributes is not None else None
        except ValueError:
            doc = None
        out.append((r.id, r.sku, r.name, doc, r.attributes is not None and doc is None))
    return out


def _get(doc, key):
    return doc.get(key) if isinstance(doc, dict) else None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, default=str)


def _same_json(a, b):
    return json.loads(a, parse_float=decimal.Decimal) == json.loads(b, parse_float=decimal.Decimal)


def test_extract_text_and_equals(products):
    docs = _docs(products)
    expected = {i: _text(_get(d, "brand")) for i, _, _, d, _ in docs if _get(d, "brand") is not None}
    got = {r.id: r.value for r in X.json_extract_text(products).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == v or _same_json(got[k], v)
    brands = [v for v in expected.values() if v]
    target = brands[0] if brands else "Lumo"
    got = {r.id for r in X.json_path_equals(products, "$.brand", target).collect()}
    assert got == {k for k, v in expected.items() if v == target}


def test_extract_array_and_contains(products):
    docs = _docs(products)
    expected = {i: d["colors"] for i, _, _, d, _ in docs if isinstance(_get(d, "colors"), list)}
    got = {r.id: json.loads(r.colors_array) for r in X.json_extract_array(products).collect()}
    assert got == expected

    def contains(v, t):
        def eq(a, b):
            if isinstance(a, bool) or isinstance(b, bool):
                return isinstance(a, bool) and isinstance(b, bool) and a == b
            if isinstance(a, (int, decimal.Decimal)) and isinstance(b, (int, decimal.Decimal)):
                return a == b
            return type(a) is type(b) and a == b
        if isinstance(v, list):
            return any(eq(e, t) for e in v if not isinstance(e, (list, dict)))
        return v is not None and not isinstance(v, dict) and eq(v, t)

    for scalar, value in (('"Red"', "Red"), ("1", 1)):
        got = {r.id for r in X.json_contains(products, "$.colors", scalar).collect()}
        assert got == {i for i, _, _, d, _ in docs if contains(_get(d, "colors"), value)}


def test_specs_keys_length(products):
    docs = _docs(products)
    expected = []
    for i, _, name, d, _ in docs:
        specs = _get(d, "specs")
        if isinstance(specs, list):
            for n, e in enumerate(specs):
                obj = isinstance(e, dict)
                expected.append((i, n, name, _text(e.get("name")) if obj else None,
                                 _text(e.get("value")) if obj else None))
    got = [(r.product_id, r.spec_index, r.product_name, r.spec_name, r.spec_value)
           for r in X.json_explode_specs(products).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

    keys = {i: sorted(d.keys()) for i, _, _, d, _ in docs if isinstance(d, dict) and d}
    assert {r.id: list(r.available_attribute_keys) for r in X.json_keys(products).collect()} == keys
    lengths = {i: len(d) for i, _, _, d, _ in docs if isinstance(d, dict) and len(d) > 3}
    assert {r.id: r.attribute_count for r in X.json_length(products).collect()} == lengths


def _num(v, places):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        try:
            if not v or v.strip() != v:
                return None
            v = decimal.Decimal(v)
        except decimal.InvalidOperation:
            return None
        if not v.is_finite():
            return None
    if not isinstance(v, (int, decimal.Decimal)):
        return None
    return decimal.Decimal(v).quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)


def test_flatten_typed(products):
    docs = _docs(products)
    expected = {}
    for i, _, name, d, _ in docs:
        if not isinstance(d, dict):
            continue
        brand = d.get("brand") if isinstance(d.get("brand"), str) else None
        w = _num(d.get("weight_g"), 2)
        w = w if w is not None and abs(w) < 10 ** 8 else None
        r = _num(d.get("rating_score"), 1)
        r = r if r is not None and abs(r) < 100 else None
        c = _num(d.get("review_count"), 10)
        c = int(c) if c is not None and abs(c) < 2 ** 31 else None
        expected[i] = (name, brand, w, r, c)
    got = {r.id: (r.name, r.brand, r.weight_g, r.rating_score, r.review_count)
           for r in X.json_flatten_typed(products).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], (k, got[k], expected[k])


def _first_match(doc, pattern):
    regex_like = pattern  # LIKE with % and _ only; no escapes in the patterns used here
    glob = regex_like.replace("*", "[*]").replace("?", "[?]").replace("%", "*").replace("_", "?")

    def walk(v, path):
        if isinstance(v, dict):
            for k in sorted(v):
                hit = walk(v[k], f"{path}.{k}")
                if hit:
                    return hit
        elif isinstance(v, list):
            for n, e in enumerate(v):
                hit = walk(e, f"{path}[{n}]")
                if hit:
                    return hit
        elif isinstance(v, str) and fnmatchcase(v, glob):
            return path
        return None
    return walk(doc, "$")


@pytest.mark.parametrize("pattern", ["Apple", "%Red%", "N_vy"])
def test_search(products, pattern):
    docs = _docs(products)
    expected = {i: _first_match(d, pattern) for i, _, _, d, _ in docs if d is not None}
    expected = {k: v for k, v in expected.items() if v}
    got = {r.id: r.path_to_apple for r in X.json_search(products, pattern).collect()}
    assert got == expected


def test_brand_column_keeps_every_row(products):
    out = X.with_brand(products)
    assert out.count() == products.count()
    assert "brand" in out.columns and not math.isnan(0.0)
