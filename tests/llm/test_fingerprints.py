"""Fingerprints and their comparison, on texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pricelake.llm.fingerprints import LETTERS, edited_fingerprints, fingerprint, likeness, with_fingerprints, with_next


def _text(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéfghij漢", k=rng.randrange(2, 9))) for _ in range(words))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _likeness(one, other):
    (n, *a), (m, *b) = one.split(":"), other.split(":")
    lines = {0: (a[0], b[0]), 1: (a[0], b[1]), -1: (a[1], b[0])}.get(int(n) - int(m))
    return 0.0 if lines is None else 1.0 - _distance(*lines) / max(1, *map(len, lines))


@pytest.mark.parametrize("words", [12, 60, 400, 9000])
def test_a_change_keeps_most_letters(words):
    text, other = _text(words, words), _text(words + 1, words)
    cut = len(text) // 2
    assert _likeness(fingerprint(text), fingerprint(text)) == 1
    assert _likeness(fingerprint(text), fingerprint(text[:cut] + "!" + text[cut:])) > 0.8
    assert _likeness(fingerprint(text), fingerprint("new start " + text)) > 0.7
    assert _likeness(fingerprint(text), fingerprint(text[: 2 * len(text) // 3] + other[: len(text) // 3])) > 0.45
    assert _likeness(fingerprint(text), fingerprint(other)) < 0.3


@pytest.mark.parametrize("text", [None, "", "a", "abcdef", "a" * 100_000, "ab" * 50_000, "\0" * 5000, " "])
def test_odd_texts_have_short_fingerprints(text):
    bits, fine, coarse = fingerprint(text).split(":")
    assert len(coarse) <= len(fine) <= 2 * LETTERS + 1 and bool(fine) == bool(text)


def test_likeness_in_spark_equals_plain_code(spark):
    texts = [None, "", *(_text(i, 2 ** (i % 12)) for i in range(40))]
    made = [fingerprint(t) for t in texts]
    pairs = [(a, b, _likeness(a, b)) for a in made for b in made]
    got = spark.createDataFrame(pairs, "a string, b string, expected double").withColumn("got", likeness(F.col("a"), F.col("b")))
    assert got.where("got is null or abs(got - expected) > 1e-12").count() == 0
    assert spark.createDataFrame([(None, "2::")], "a string, b string").select(likeness(F.col("a"), F.col("b"))).first()[0] is None


@pytest.mark.parametrize("rows_per_part", [20_000, 7, 1])
def test_next_rows_across_ranges(spark, rows_per_part):
    ids = random.Random(2).sample(range(-(10**18), 10**18), 60) + [7, 7, 7, None, None, 2**60 + 1, 2**60 + 2]
    rows = [(i, f"t{n:03}", n) for n, i in enumerate(ids)]
    table = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = [(a[0], a[1], b[1]) for a, b in zip(ordered, ordered[1:] + ordered[:1])]
    got = [tuple(r) for r in with_next(table, ["text"], rows_per_part).collect()]
    key = lambda r: r[1]
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_query_on_odd_rows(spark, tmp_path):
    rows = [(i, _text(i % 20, 3 * i % 70)) for i in range(50)] + [(50, None), (51, ""), (52, "x" * 3000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in edited_fingerprints(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    ordered = [(i, t or "") for i, t in sorted(rows, reverse=True)]
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert (got[i].n_chars, got[i].fingerprint) == (len(text), fingerprint(text))
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].edited_fingerprint == fingerprint(edited)
        assert got[i].near_edited == pytest.approx(_likeness(fingerprint(text), fingerprint(edited)))
        assert got[i].near_next == pytest.approx(_likeness(fingerprint(text), fingerprint(following)))


def test_no_documents_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert with_next(empty, ["text"]).collect() == []
    clash = spark.createDataFrame([(1, "a", "old")], "doc_id long, text string, mark string")
    assert with_fingerprints(clash, {"text": "mark"}).first().asDict() == {"doc_id": 1, "text": "a", "mark": fingerprint("a")}
