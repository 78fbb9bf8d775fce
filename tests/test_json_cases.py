"""Hand-built attribute documents with odd shapes.

All documents here are made up for the tests, including the truncated one.
"""

import json

import pytest

from pricelake.operators import attributes as X

DOCS = [
    (1, '{"brand": "Lumo", "colors": ["Red", "Olive"], "n": 1}'),
    (2, '{"brand": "", "colors": "Red", "n": 1.0}'),
    (3, '{"brand": null, "colors": [["Red"]], "n": "1"}'),
    (4, '{"brand": "Lumo", "brand": "Vexa", "colors": ["red", "Crimson Red"]}'),
    (5, '{"brand": "Truncated", "colors": ["Red"'),
    (6, None),
    (7, '[1, 2, 3]'),
    (8, '{}'),
    (9, '{"specs": [{"name": "Power", "value": 900}, {"name": "Apple_Pie%"}, 5], "z": {"a": "Apple"}}'),
]


@pytest.fixture
def products(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = [(i, f"SKU-{i}", f"Item {i}", doc) for i, doc in DOCS]
    return spark.createDataFrame(rows, "id long, sku string, name string, attributes string")


def test_text_values(products):
    got = {r.id: r.value for r in X.json_extract_text(products).collect()}
    assert got == {1: "Lumo", 2: "", 4: "Vexa"}
    assert {r.id for r in X.json_path_equals(products, "$.brand", "Lumo").collect()} == {1}
    brands = {r.id: r.brand for r in X.with_brand(products).collect()}
    assert brands[3] is None and brands[5] is None and brands[6] is None and len(brands) == len(DOCS)


def test_contains_is_typed(products):
    assert {r.id for r in X.json_contains(products, "$.colors", '"Red"').collect()} == {1, 2}
    assert {r.id for r in X.json_contains(products, "$.n", "1").collect()} == {1, 2}
    assert {r.id for r in X.json_contains(products, "$.n", '"1"').collect()} == {3}


def test_arrays_keys_lengths(products):
    arrays = {r.id: json.loads(r.colors_array) for r in X.json_extract_array(products).collect()}
    assert arrays == {1: ["Red", "Olive"], 3: [["Red"]], 4: ["red", "Crimson Red"]}
    keys = {r.id: list(r.available_attribute_keys) for r in X.json_keys(products).collect()}
    assert keys == {1: ["brand", "colors", "n"], 2: ["brand", "colors", "n"], 3: ["brand", "colors", "n"],
                    4: ["brand", "colors"], 9: ["specs", "z"]}
    assert X.json_length(products).count() == 0


def test_specs_and_search(products):
    specs = sorted((r.product_id, r.spec_index, r.spec_name, r.spec_value)
                   for r in X.json_explode_specs(products).collect())
    assert specs == [(9, 0, "Power", "900"), (9, 1, "Apple_Pie%", None), (9, 2, None, None)]
    found = {r.id: r.path_to_apple for r in X.json_search(products, "Apple").collect()}
    assert found == {9: "$.z.a"}
    found = {r.id: r.path_to_apple for r in X.json_search(products, "Apple\\_Pie\\%").collect()}
    assert found == {9: "$.specs[1].name"}
    found = {r.id: r.path_to_apple for r in X.json_search(products, "%Red").collect()}
    assert found == {1: "$.colors[0]", 2: "$.colors", 3: "$.colors[0][0]", 4: "$.colors[1]"}
