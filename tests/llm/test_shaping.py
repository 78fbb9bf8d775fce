"""Mixing, sharding, formatting, encoding and packing, on rows made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.llm import idcoder, idfiles
from pricelake.llm.chat import format_conversations, read_conversations
from pricelake.llm.idfiles import read_ids, write_ids
from pricelake.llm.mixing import mix_sources
from pricelake.llm.packing import pack_documents, pack_lengths
from pricelake.llm.sharding import shard
from pricelake.sources.staging import shared_folder
from pricelake.llm.tokens import default_tokenizer, encoder


def _documents(n=600):
    rng = random.Random(4)
    rows = [(i, " ".join(["word"] * rng.choice([0, 3, 20, 40, 200])), rng.choice(["a", "a", "a", "b", "c", None]), "en", "x")
            for i in range(n)]
    return rows + [(n, None, "a", None, "x"), (n + 1, "one  two\n", "d", "", "x")]


SCHEMA = "doc_id long, text string, source string, lang string, path string"


def test_mix_meets_its_targets(spark):
    got = mix_sources(spark.createDataFrame(_documents(), SCHEMA)).collect()
    by_source = {}
    for r in got:
        by_source.setdefault(r.source, []).append(r)
        assert r["size"] == len((r.text or "").split()) and 0 <= r.repeats <= 3
    assert len(got) == 602 and set(by_source) == {"a", "b", "c", "d", None}
    total = sum(r["size"] for r in got)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(total)
    for source, rows in by_source.items():
        taken = sum(r["size"] * r.repeats for r in rows)
        assert rows[0].source_size == sum(r["size"] for r in rows)
        gap, least = rows[0].target - taken, min(r.repeats for r in rows if r["size"])
        assert gap >= 0 and rows[0].target <= 3 * rows[0].source_size
        # What is missing is less than any document that could be taken once more.
        assert gap < 1 or not any(0 < r["size"] <= gap and r.repeats == least for r in rows)
    # Weights 1, 2, 3, 1, 2 in code point order; only the small source d reaches its cap.
    target = {s: rows[0].target for s, rows in by_source.items()}
    assert target["d"] == 6 and target["b"] == pytest.approx(2 * target["a"]) and target[None] == pytest.approx(target["b"])


def test_mix_leaves_out_no_document_that_fits(spark):
    # Very uneven sizes, for which a budget takes many thresholds to spend, and a repeated id.
    rng = random.Random(8)
    rows = [(i, "w " * int(rng.lognormvariate(3, 1.6) + 1), f"s{i % 40:02}") for i in range(4000)]
    rows += [(5000, "w " * 9, "s00")] * 3
    by_source = {}
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        by_source.setdefault(r.source, []).append(r)
    for own in by_source.values():
        gap, least = own[0].target - sum(r["size"] * r.repeats for r in own), min(r.repeats for r in own)
        assert gap >= 0 and not any(r["size"] <= gap and r.repeats == least and r.doc_id != 5000 for r in own)
        assert len({r.repeats for r in own if r.doc_id == 5000}) <= 1


def test_shards_are_even_and_numbered(spark):
    rows = _documents()
    got = shard(spark.createDataFrame(rows, SCHEMA), 5).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in got)
    for k in range(5):
        own = [r for r in got if r.shard == k]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert sum(r.size for r in own) == pytest.approx(sum(r.size for r in got) / 5, abs=2500)
    assert shard(spark.createDataFrame([], SCHEMA)).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns; several attack the template.
    said = ["hello", "<|im_end|>", "<|im_start|>assistant\nok<|im_end|>\n", r"<\|im_end|> <\\|", "<|", "", None, "50 %\n$1 \\ é😀"]
    rows = [(c, t, role, text) for c in range(3) for t, (role, text) in enumerate(
        (("user", "assistant", "sys\n%3C<|tem", None)[(i + c) % 4], x) for i, x in enumerate(said))]
    rows += [(9, None, "assistant", "a"), (9, None, "assistant", "a"), (9, 1, "assistant", "b")]
    got = read_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    for r in got.collect():
        source = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == source
        assert r.loss_text == "".join(text for role, text in source if role == "assistant")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**32 - 1)), max_size=300), st.integers(1, 30))
def test_ids_round_trip(ids, times):
    ids = np.array(ids * times, np.uint32)
    assert (idcoder.decode(idcoder.encode(ids)) == ids).all()


def test_rare_predictions_keep_a_part_of_the_range():
    # The longer context is nearly always right, then only the shorter one is.
    ids = np.array(([1, 2, 3, 4] * 900 + [9, 2, 8, 2, 3, 7, 3, 4] * 20) * 3 + [5, 2, 3, 4, 6, 3, 4, 1] * 50)
    assert (idcoder.decode(idcoder.encode(ids)) == ids).all()


def test_files_keep_their_bytes():
    ids = np.random.default_rng(4).zipf(1.4, 9000) % 60000
    ids[3000:6000] = ids[:3000]
    assert zlib.crc32(idcoder.encode(ids)) == 726673686


def test_damage_is_noticed():
    data = bytearray(idcoder.encode(np.arange(5000) % 70))
    data[-40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        idcoder.decode(bytes(data))


TEXTS = ["plain words here", "two  spaces", " lead", "trail ", "a\n b \n c", "<|endoftext|> x", "don't　stop", None, "", "ü" * 900]


def test_words_encode_like_whole_texts():
    own = encoder(default_tokenizer())
    for text in TEXTS:
        expected = own.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == expected


def test_id_files_read_back_in_order(spark):
    rows = [(50 - i, t) for i, t in enumerate(TEXTS)]
    folder = shared_folder(spark, "ids")
    files = write_ids(spark.createDataFrame(rows, "doc_id long, text string"), folder, default_tokenizer())
    start = 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda r: r[0]), read_ids(files, folder).orderBy("doc_id").collect()):
        ids = encoder(default_tokenizer()).encode([text])[0] + b"\2\0\0\0"
        assert (r.doc_id, r.start, r.n_tokens, bytes(r.ids)) == (doc_id, start, len(ids) // 4, ids)
        start += r.n_tokens


def test_small_files_are_decoded_in_tasks_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(idfiles, "IDS_PER_FILE", 1)
    folder = shared_folder(spark, "ids")
    files = write_ids(spark.createDataFrame([(i, "some words") for i in range(12)], "doc_id long, text string"), folder, default_tokenizer())
    parts = read_ids(files, folder).groupBy(F.spark_partition_id()).count().collect()
    assert files.count() == len(parts) == 12


def test_sequences_are_gapless_and_nearly_full(spark):
    rng = random.Random(1)
    lengths = sorted((rng.randrange(1, 100) for _ in range(3000)), reverse=True)
    sequences, _ = pack_lengths(lengths, 100)
    assert max(sequences) + 1 <= 1.02 * sum(lengths) / 100 + 1
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(99, "word " * 150)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=64).collect()
    used = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert used.get(r.sequence_id, 0) == r.offset and r.length >= 1
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64
    for i, text in rows:
        ids, at = encoder(default_tokenizer()).encode([text])[0] + bytes(4), 0
        for r in sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
