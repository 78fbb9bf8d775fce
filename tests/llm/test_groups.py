"""Near-duplicate groups against brute force, on rows made up for the tests."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import minhash, projections
from pricelake.operators.components import components
from pricelake.llm.minhash import near_duplicates


def _smallest_reachable(ids, linked):
    part = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(part[a], part[b])
            if part[a] != least or part[b] != least:
                part[a] = part[b] = least
                changed = True
    return part


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_minhash_groups_equal_brute_force(spark, words, percent):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE\vtwo", "é one two"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 8, 40, 200]))]
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)]

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingles(t) for i, t, _ in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    part = _smallest_reachable(sets, linked)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), words, percent)
    assert sorted(got.collect()) == sorted((i, len(s), part[i], part[i] == i) for i, s in sets.items())


def test_no_documents_give_no_groups(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(projections, "BLOCK", 16)  # so that the large group is cut into blocks
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 32))
    near = [c + rng.standard_normal(32) * s for c in centres for s in (0.02, 0.1, 0.2, 0.3)]
    near += [centres[0] + rng.standard_normal(32) * 0.05 for _ in range(60)]
    vectors = [[float(np.float32(x)) for x in v] for v in near]
    vectors += [vectors[3], vectors[3], None, [], [0.0] * 32, [math.nan] + [1.0] * 31, [None] + [1.0] * 31,
                [math.inf] + [1.0] * 31, [1.0, 2.0]]
    rows = list(enumerate(vectors))
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[: len(near) + 2]}
    linked = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.95]
    part = _smallest_reachable(range(len(rows)), linked)
    count = [sum(i in pair for pair in linked) for i, _ in rows]
    got = projections.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(got.collect()) == [(i, count[i], part[i], part[i] == i) for i, _ in rows]


def test_a_large_group_of_near_copies_needs_few_pairs(spark, monkeypatch):
    """Copies of one text, many pairs of which are less alike than the limit: nearly
    all are found, and pairs don't grow with the square of their number."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(5000)]
    base = [rng.choice(vocabulary) for _ in range(200)]
    texts = []
    for _ in range(700):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(200)] = rng.choice(vocabulary)
        texts.append(copy)
    sets = [{tuple(t[i : i + 5]) for i in range(196)} for t in texts]
    linked = [(a, b) for a in range(700) for b in range(a) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    part = _smallest_reachable(range(700), linked)
    compared = []
    confirm = minhash._confirmed
    monkeypatch.setattr(minhash, "_confirmed", lambda docs, pairs, *rest: compared.append(pairs.count()) or confirm(docs, pairs, *rest))
    got = {r.doc_id: r.component_id for r in near_duplicates(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()}
    assert all(got[i] == i or got[i] >= part[i] for i in got)
    assert sum(got[i] == part[i] for i in got) >= 0.98 * 700
    assert sum(compared) < 40 * 700 < len(linked)


def test_thinly_linked_copies_are_all_found(spark, monkeypatch):
    """A large group of copies made up for the test. Most pairs are less alike than
    the limit, so that no single document is linked with many others."""
    monkeypatch.setattr(minhash, "BLOCK", 1 << 15)  # so that the group is cut into blocks
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]
    base = [rng.choice(vocabulary) for _ in range(200)]
    texts = []
    for _ in range(400):
        copy = list(base)
        for _ in range(rng.randrange(3, 9)):
            copy[rng.randrange(200)] = rng.choice(vocabulary)
        texts.append(copy)
    sets = [{tuple(t[i : i + 5]) for i in range(196)} for t in texts]
    linked = [(a, b) for a in range(400) for b in range(a) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    part = _smallest_reachable(range(400), linked)
    got = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert 1 < len(set(part.values())) < 400
    assert {r.doc_id: r.component_id for r in got.collect()} == part


def test_common_shingles_equal_set_sizes():
    rng = np.random.default_rng(2)
    sides = [[np.unique(np.concatenate([rng.integers(0, 40, 20), rng.integers(100, 9000, n)])) for n in rng.integers(0, 90, size)]
             for size in (70, 50)]
    got = minhash.common_shingles(*[pa.array(s, pa.list_(pa.int64())) for s in sides])
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sides[1]] for a in sides[0]]
