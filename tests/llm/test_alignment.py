"""Token alignment against a plain count over all links, on texts made up for the tests."""

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricelake.llm import alignment
from pricelake.llm.tokens import default_tokenizer

TEXTS = ["the cat sat on the mat, the cat!", "the cat sat", "Größe naïve 漢字 the", "<|endoftext|> <s> x", "two  spaces ",
         "\ttabs\n\nlines", None, "", " ", "the " * 300, "ﬁ ligature", "the cat sat", "x" * 5000, "\0 nul", "a▁b"]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


def _expected(texts):
    """Walk both token lists of each text byte by byte."""
    a_tool = Tokenizer.from_file(default_tokenizer())
    a_tool.encode_special_tokens = True
    b_tool = SentencePieceProcessor(model_file=alignment.default_pieces())
    a_bytes = alignment.byte_level_tokens(a_tool.get_vocab())
    b_bytes = alignment.piece_tokens(b_tool)
    found = []
    for text in texts:
        a = a_tool.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tool.encode(text or "")
        raw = (" " + (text or "")).encode()
        groups, links = [], []
        if text and raw == b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b):
            i = j = end_a = end_b = 0
            while i < len(a):
                start = i, j
                end_a, end_b, i, j = end_a + len(a_bytes[a[i]]), end_b + len(b_bytes[b[j]]), i + 1, j + 1
                while end_a != end_b:
                    if end_a < end_b:
                        end_a, i = end_a + len(a_bytes[a[i]]), i + 1
                    else:
                        end_b, j = end_b + len(b_bytes[b[j]]), j + 1
                groups.append(",".join(map(str, a[start[0]:i])) + "|" + ",".join(map(str, b[start[1]:j])))
                links.append((a[i - 1], b[j - 1]))
        else:
            a = b = []
        found.append((a, b, groups, links))
    counts = Counter(x for *_, links in found for x in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = [(len(a), len(b), len(groups), len(links), ";".join(groups), sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links)) for a, b, groups, links in found]
    return rows, counts, Counter(x for *_, links in found for x in set(links))


@pytest.mark.parametrize("most", [alignment.BLOCK_LINKS, 50])
def test_links_and_scores_equal_a_plain_count(spark, monkeypatch, most):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", most)
    rows, links, documents = _expected(TEXTS)
    assert rows[3][0] and rows[9][6] > 1000 and not rows[14][0]  # special strings are text; a changed text has no tokens
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, place int")
    aligned = alignment.align(table.repartition(3)).checkpoint()
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in alignment.link_scores(aligned).collect()}
    assert got == dict(enumerate(rows))
    counted = {(r.a, r.b): (r.links, r.documents) for r in alignment.pair_counts(aligned).collect()}
    assert counted == {pair: (n, documents[pair]) for pair, n in links.items()}


def test_query_digests_the_groups(spark, tmp_path):
    texts = [*TEXTS, *TEXTS[:3]]
    spark.createDataFrame([(i % 15, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows, *_ = _expected(texts)
    digest = lambda groups: groups and hashlib.sha256(groups.encode()).hexdigest()
    got = alignment.token_alignment(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.groups_sha256, r.n_best, r.count_sum) for r in got) == sorted(
        (i % 15, digest(r[4]), r[5], r[6]) for i, r in enumerate(rows))


def test_no_documents(spark):
    assert alignment.link_scores(alignment.align(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
