"""The stages of the corpus pipeline, on documents and labels made up for the tests."""

import random

import pytest

import corpus_pipeline as P

# Extra columns named like those that the stages add themselves.
EXTRA = ["row", "_text", "_spans", "n_removed", "kept_text", "number", "target", "whole", "size", "copy", "repeats", "score",
         "key", "others", "c0", "id", "a.b"]
SCHEMA = "doc_id long, text string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in EXTRA)


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), *(f"{c}{i}" for c in EXTRA)) for i, t, s in rows], SCHEMA)


def _labels(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def _others_kept(got):
    return all(r[c] == f"{c}{r.doc_id}" for r in got for c in EXTRA)


def test_toxic_documents_go(spark, tmp_path):
    rows = [(i, _words(i, 40) + (" vile nasty slurs hateful scum" * 2 if i % 4 == 0 else ""), "s") for i in range(400)] + [(400, None, "s"), (401, "", None)]
    _labels(spark, tmp_path, [(i, 1, int(i % 4 == 0)) for i in range(200)])
    docs = _docs(spark, rows)
    got = P.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert got and got[0].__fields__ == docs.columns and _others_kept(got)
    assert {r.doc_id for r in got} == {i for i, *_ in rows if i % 4 or i == 400}


def test_one_of_each_group_stays(spark):
    text, other = _words(1, 200), _words(2, 200)
    rows = [(1, text, "a"), (1, text, "a"), (2, text + " end", "a"), (3, other, "b"), (3, other, "b"), (4, _words(3, 90), None),
            (4, _words(4, 90), None), (5, None, "a"), (5, None, "a"), (6, "", "a"), (7, "", "a"), (None, text, "a"), (None, _words(5, 90), "a")]
    docs = _docs(spark, rows)
    got = P.drop_near_duplicates(spark, docs, "").collect()
    assert got[0].__fields__ == docs.columns and _others_kept(got)
    texts = [r.text for r in got]
    assert sum(t in (text, text + " end") for t in texts) == 1 and texts.count(other) == 1 and texts.count(None) == 1
    assert sorted(r.doc_id for r in got if r.text == "") == [6, 7]
    assert all(texts.count(_words(i, 90)) == 1 for i in (3, 4, 5)) and len(got) == 8


def test_shared_passages_go(spark):
    shared = _words(9, 60)
    rows = [(1, _words(1, 30) + " " + shared, "a"), (2, shared + " " + _words(2, 30), "a"), (3, shared, "a"), (4, None, "a"), (5, "few words", None)]
    docs = _docs(spark, rows)
    got = {r.doc_id: r for r in P.cut_repeats(spark, docs, "").collect()}
    assert {i: r.text.strip() for i, r in got.items()} == {1: _words(1, 30), 2: _words(2, 30), 4: "", 5: "few words"}
    assert _others_kept(got.values()) and all(r.n_chars == len(r.text) for r in got.values()) and got[1].__fields__ == docs.columns


def test_mix_takes_whole_documents(spark):
    docs = _docs(spark, [(i, _words(i, 20), "abc"[i % 3]) for i in range(90)] + [(90, None, None)])
    got = P.mix(spark, docs, "").collect()
    assert got[0].__fields__ == docs.columns and _others_kept(got)
    words = {s: sum(len(r.text.split()) for r in got if r.source == s) for s in "abc"}
    assert words == {"a": 300, "b": 600, "c": 900}


@pytest.mark.parametrize("rows", [[], [(1, "only one", None)], [(i % 40, _words(i % 40, 30), "s") for i in range(60)]])
def test_whole_run(spark, tmp_path, rows):
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    _labels(spark, tmp_path, [(1, 1, 0)])
    got = P.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {i for i, *_ in rows} and all(r.offset + r.length <= 2048 for r in got)
    assert len(got) == len({i for i, *_ in rows})
