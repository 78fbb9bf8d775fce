"""Infilling against a plain split into units, on texts made up for the tests."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from pricelake.llm.infill import Units, fill_in_middle, infilled_documents

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
TEXTS = ["one two  three\n four", "", None, "   ", "x", " x ", "a<P>b c", "ü 漢字 é x y\x1fz \x00", "tail  \n", "<S", "a < b <", "<M >",
         "word " * 9000, "é" * 5000, "٠† ഍ ठ", "a\x85b\x0bc\x0cd"]


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_and_texts(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", 1) for i in range(400)] + [(None, "no id here", "x", 2), (5, " x ", "x", 3), (5, " x ", "x", 3)]
    got = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string, n int")).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted([(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got], key=key) == sorted(
        [(i, *_expected(i, text)) for i, text, *_ in rows], key=key)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_query_restores_every_text(spark, tmp_path):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(300)]
    spark.createDataFrame(rows, "doc_id int, text string").write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    got = {r.doc_id: r for r in infilled_documents(spark, str(tmp_path)).collect()}
    for i, text in rows:
        assert got[i].restored_sha256 == digest(text) and got[i].output_sha256 == digest(_expected(i, text)[-1])


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab \n\t\x1f é漢\x0e!")), max_size=6))
def test_every_cut_is_a_unit_end(texts):
    raw = [t.encode() for t in texts]
    edges = np.cumsum([0, *map(len, raw)])
    units = Units(np.frombuffer(b"".join(raw), np.uint8), edges[:-1], edges[1:])
    split = [UNIT.findall(t) for t in texts]
    assert units.sizes.tolist() == list(map(len, split))
    for k in range(max(map(len, split), default=0) + 1):
        wanted = np.array([min(k, len(s)) for s in split], np.int64)
        assert units.cut(wanted).tolist() == [
            int(e) + len("".join(s[:n]).encode()) for e, s, n in zip(edges, split, wanted)]
