"""Operators on whole texts, on rows made up for the tests."""

import hashlib
import random
import tracemalloc
import zlib
from collections import Counter

import pytest

from corpus_pipeline import cut_repeats
from pricelake.llm import quality_rules as Q
from pricelake.llm import repeats
from pricelake.llm.toxicity import score, train


def _without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        cut = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                cut[i : i + length] = b"\1" * length
        kept = bytes(b for b, c in zip(d, cut) if not c)
        out.append((len(d), sum(cut), len([x for x in bytes(cut).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most_pieces", [8192, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(repeats, "MOST_PIECES", most_pieces)  # 2 sends most buckets the way of crowded ones
    rng = random.Random(1)
    noise = lambda n: "".join(rng.choice("abcdefgh ü") for _ in range(n))
    shared, other = noise(90), noise(50)
    texts = [None, "", "short", "a" * 300, "xyz" * 60, noise(400)]
    texts += [noise(rng.randrange(60)) + shared + noise(rng.randrange(60)) for _ in range(12)]
    texts += [noise(30) + shared[:45] + noise(9) + other + other, texts[5], other, shared + shared[20:]]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start long"), 40)
    found = [tuple(r) for r in got.orderBy("doc_id").select("n_bytes", "n_removed", "n_spans", "kept_sha256").collect()]
    assert found == _without_repeats(texts, 40)


@pytest.mark.parametrize("most_pieces", [8192, 2])
def test_repeated_words_equal_brute_force(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(repeats, "MOST_PIECES", most_pieces)
    rng = random.Random(6)
    noise = lambda n: [rng.choice(["a", "be", "sea", "über", "echo"]) for _ in range(n)]
    shared = noise(40)
    texts = [[], ["a"] * 300, ["x", "yz"] * 90, noise(9), shared[:11], shared[5:17]]
    texts += [noise(rng.randrange(30)) + shared + noise(rng.randrange(30)) for _ in range(12)]
    seen = Counter(tuple(t[i : i + 12]) for t in texts for i in range(len(t) - 11))
    left = []
    for t in texts:
        cut = {i + k for i in range(len(t) - 11) if seen[tuple(t[i : i + 12])] > 1 for k in range(12)}
        left.append([w for i, w in enumerate(t) if i not in cut])
    rows = [(i, "".join(w + rng.choice([" ", "\n", " \t"]) for w in t)) for i, t in enumerate(texts)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 12, words=True)
    assert [r.kept_text.split() for r in got.orderBy("doc_id").collect()] == left


def test_passages_of_more_than_50_words_are_cut(spark):
    # 51 words of 3 letters, far below 400 bytes; the other passage has 50.
    long, short = [f"a{i}" for i in range(10, 61)], [f"b{i}" for i in range(10, 60)]
    rows = [(1, "one " + " ".join(long) + " two"), (2, "\n".join(long) + "\n"), (3, "three\n" + "  ".join(long)),
            (4, " ".join(short) + " four"), (5, "five " + " ".join(short)), (6, " ")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in cut_repeats(spark, docs, "").collect()}
    assert got == {1: ("one  two", 8), 3: ("three\n", 6)} | {i: (t, len(t)) for i, t in rows[3:]}


def test_maximal_repeats_hold_all_occurrences():
    groups = repeats.suffix_groups([b"1abcdefX", b"2abcdefY", b"3abcdZ"], 4)
    longest = {size: sorted(found) for _, _, size, found in groups}
    assert longest == {6: [(0, 1), (1, 1)], 4: [(2, 1)]}
    parents = {size: parent for _, parent, size, _ in groups}
    assert parents[4] == -1 and parents[6] == next(i for i, _, size, _ in groups if size == 4)


def test_suffixes_of_many_near_copies_take_bounded_memory(monkeypatch):
    rng = random.Random(3)
    body = bytes(rng.choices(b"abcdefgh ", k=1400))
    pieces = [bytes(rng.choice(b"xyz") if rng.random() < 0.01 else x for x in body) for _ in range(300)]
    suffixes = sum(len(x) - 39 for x in pieces)
    tracemalloc.start()
    try:
        found = repeats.suffix_groups(pieces[:60], 40)
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        repeats._repeats(pieces, 40, False)
        assert tracemalloc.get_traced_memory()[1] - before < 250 * suffixes
    finally:
        tracemalloc.stop()
    places = lambda groups: sorted((size, sorted(places)) for _, _, size, places in groups)
    monkeypatch.setattr(repeats, "MOST_COPIED", 0)
    assert places(repeats.suffix_groups(pieces[:60], 40)) == places(found)


def test_quality_measures_and_ledger(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, None), (3, "a b c a b c d"), (4, "x # y\nx # y\n\nz"), (5, good.upper() + " !" * 30)]
    entries = Q.ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in entries.collect()}
    assert got[1].failures == 0 and got[1].n_words == 80
    assert (got[2].n_words, got[2].failures) == (0, Q.rule_mask(["too_short"]))
    assert (got[3].n_words, got[3].n_repeat_words, got[3].word_chars) == (7, 6, 7)
    assert (got[4].n_symbols, got[4].n_dup_lines) == (2, 1)
    assert got[5].failures & Q.rule_mask(["shouting"])
    ablated = {r.rule: (r.failing, r.failing_alone, r.kept_without) for r in Q.ablation(entries, "base").collect()}
    assert ablated == {"too_short": (3, 1, 3), "repeats_itself": (2, 0, 2)}


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults, which stand for toxic text.
    rng = random.Random(2)
    plain, insults = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)], ["vilefoo", "nastybar", "rudebaz"]
    rows = []
    for i in range(900):
        toxic = i % 8 == 0
        said = [rng.choice(plain) for _ in range(60)] + [rng.choice(insults) for _ in range(3 * toxic)]
        rng.shuffle(said)
        rows.append((i, " ".join(said), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    kept = "crc32(cast(cast(doc_id as string) as binary)) % 4 <> 2"
    model = train(documents.drop("toxic").where(kept), documents.where(kept))
    held = {i: t for i, _, t in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    scores = {r.doc_id: r.score for r in score(documents, model).collect()}
    assert sum((scores[i] >= 0.3) == bool(t) for i, t in held.items()) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.3 for r in score(odd, model).collect())


def test_toxicity_without_labels_returns_the_prior(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score(documents, model).first().score < 0.01
