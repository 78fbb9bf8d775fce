"""Long passages that repeat anywhere in a corpus, found with suffix arrays.

A suffix array of a whole corpus fits no machine, so its suffixes are dealt
into buckets by content first. The key of a suffix is the smallest hash of the
short byte grams inside its first ``length`` bytes: suffixes that share so many
bytes share the key, wherever they stand. Neighbouring suffixes mostly share
theirs too and travel as one piece of text.

Pieces whose key is unique cannot repeat and are dropped before any text moves.
Equal pieces enter once. In each bucket, the suffixes in order, with the
lengths of their common prefixes, form an enhanced suffix array; one scan with
a stack gives its tree of common-prefix intervals. An interval whose suffixes
have different bytes before them is a maximal repeat.

Lengths can also count words. Each text is then a row of 64-bit word hashes,
and what is said of bytes here holds for these.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .grouping import whole_groups
from pricelake.sources.staging import staged
from .textbytes import SPACE, as_bytes, gram_hashes, prefix_hashes, runs, sliding_minimum, span_hashes, word_hashes

#: A long text is cut into pieces in steps of so many bytes; a piece's suffixes start in at most so many bytes.
STEP, MOST_STARTS = 1 << 20, 1024
#: Different pieces, and their bytes, that one task takes from a bucket. Larger buckets are resolved by ``_crowded``.
MOST_PIECES, MOST_BYTES = 8192, 2 << 20
#: Bytes of suffixes that are sorted as copies of their text. Doubling sorts more of them in less memory.
MOST_COPIED = 16 << 20
#: Rows that a task hands on together.
_TOGETHER = 1 << 16


def _items(text: str | bytes | None, words: bool) -> np.ndarray:
    """What lengths count: the bytes of a text or the hashes of its words."""
    return word_hashes(as_bytes(text)) if words else as_bytes(text)


def _kind(words: bool) -> type:
    return np.uint64 if words else np.uint8


def text_pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Starts, sizes, bucket keys, digests and loop flags of a text's pieces.

    A piece of s bytes holds its first s - length + 1 suffixes, each with at
    least ``length`` bytes. Shorter texts have none. A piece may only repeat
    inside itself if its smallest gram stands at one of its suffixes but the
    last; such pieces are flagged.
    """
    gram = max(1, length // 4)
    step, most_starts = STEP // data.itemsize, MOST_STARTS // data.itemsize
    found = []
    for at in range(0, len(data) - length + 1, step):
        part = data[at : at + step + length - 1]
        grams = gram_hashes(part, gram)
        least = sliding_minimum(grams, length - gram + 1)
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        starts = np.union1d(np.append(0, cuts), np.arange(0, len(least), most_starts))
        stops = np.append(starts[1:], len(least))
        ends = stops + length - 1
        heads = np.append(0, np.cumsum(grams[: len(least)] == least))
        found.append((starts + at, ends - starts, least[starts], span_hashes(prefix_hashes(part), starts, ends),
                      heads[stops - 1] > heads[starts]))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, bool))
    return tuple(np.concatenate(x) for x in zip(*found))


def _pieces(length: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch["row"].to_numpy(), [text_pieces(_items(x.as_py(), words), length) for x in batch["text"]]
            if found:
                start, size, key, digest, loops = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(rows, [len(x[0]) for x in found])), pa.array(start.astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)),
                     pa.array(loops)], ["row", "start", "size", "key", "digest", "loops"])

    return run


def _cut(words: bool):
    """Take the bytes of the wanted pieces out of each text."""
    names = ["key", "crowded", "row", "start", "content"]
    width = np.dtype(_kind(words)).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row, text, wanted in zip(batch["row"].to_pylist(), batch["text"], batch["wanted"]):
                data = _items(text.as_py(), words).tobytes()
                out += [(w["key"], w["crowded"], row, w["start"], data[width * w["start"] : width * (w["start"] + w["size"])])
                        for w in wanted.as_py()]
            if out:
                kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)

    return run


def interval_tree(common: Iterable[int]) -> tuple[array, array, array, array, array]:
    """Common-prefix intervals of an enhanced suffix array, by one stack scan.

    ``common[i]`` is the length that entries i - 1 and i share; ``common[0]`` is
    not read. Returns depth, parent, first and last entry of each interval, and
    the deepest interval of every entry. Interval 0 is the root, of depth 0.
    """
    common = array("q", common)
    depth, parent, first, last, deepest = (array("q", x) for x in ([0], [0], [0], [len(common) - 1], []))
    top = 0

    def grow(shared: int, start: int, above: int) -> int:
        depth.append(shared)
        parent.append(above)
        first.append(start)
        last.append(-1)
        return len(depth) - 1

    for i in range(1, len(common) + 1):
        shared = common[i] if i < len(common) else 0
        if shared > depth[top]:
            top = grow(shared, i - 1, top)
            deepest.append(top)
            continue
        deepest.append(top)
        while shared < depth[top]:
            last[top] = i - 1
            above = parent[top]
            if shared > depth[above]:
                parent[top] = grow(shared, first[top], above)
                top = parent[top]
                break
            top = above
    return depth, parent, first, last, deepest


def suffix_ranks(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The place of every suffix in their order, by prefix doubling.

    ``data`` holds pieces of the given sizes end to end, and a suffix stops
    where its piece does. Equal suffixes share a place.
    """
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    ranks = (data if data.dtype == np.uint8 else np.unique(data, return_inverse=True)[1]).astype(np.int64) + 1
    known, longest = 1, int(sizes.max(initial=0))
    while known < longest:
        most = int(ranks.max()) + 1
        if most.bit_length() > 31:
            order = np.argsort(ranks)
            steps = ranks[order]
            ranks[order] = np.cumsum(np.append(True, steps[1:] != steps[:-1]))
            most = int(ranks[order[-1]]) + 1
            if most > len(data):
                break
        after = np.zeros(len(data), np.int64)
        after[:-known] = ranks[known:]
        after[left <= known] = 0
        ranks = ranks * most + after
        known *= 2
    return ranks


def _repeats(contents: list[bytes], length: int, words: bool) -> tuple[np.ndarray, ...]:
    """Parent and depth of every interval that is a maximal repeat or the root,
    else -1 and 0, and the interval, piece and offset of every occurrence."""
    data = np.frombuffer(b"".join(contents), _kind(words))
    width = data.itemsize
    sizes = np.array([len(x) // width for x in contents])
    prefix = prefix_hashes(data)
    begins = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[piece] + offset
    heads = span_hashes(prefix, at, at + length)
    order = np.argsort(heads, kind="stable")
    heads = heads[order]
    same = np.append(False, heads[1:] == heads[:-1])
    cluster = np.cumsum(~same) - 1
    # A piece's first suffix has no byte before it here, which counts as a byte of its own.
    before = np.where(offset[order] > 0, data[at[order] - 1].astype(np.int64), -1 - order)
    change = np.append(False, before[1:] != before[:-1]) & same
    order = order[np.bincount(cluster, change, cluster[-1] + 1 if len(cluster) else 0)[cluster] > 0]
    if not len(order):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    piece, offset, at, name = piece[order], offset[order], at[order], order
    ends = (begins + sizes)[piece]
    if width * int((ends - at).sum()) <= MOST_COPIED:
        whole = data.tobytes()
        tails = [whole[width * start : width * end] for start, end in zip(at.tolist(), ends.tolist())]
        order = np.array(sorted(range(len(tails)), key=tails.__getitem__))
    else:
        used = np.zeros(len(sizes), bool)
        used[piece] = True
        ranks = suffix_ranks(data[np.repeat(used, sizes)], sizes[used])
        order = np.argsort(ranks[(np.cumsum(sizes * used) - sizes * used)[piece] + offset], kind="stable")
    piece, offset, at, name, ends = (x[order] for x in (piece, offset, at, name, ends))
    a, b = at[:-1], at[1:]
    low = np.where(span_hashes(prefix, a, a + length) == span_hashes(prefix, b, b + length), length, 0)
    high = np.where(low > 0, np.minimum(ends[:-1] - a, ends[1:] - b), 0)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = span_hashes(prefix, a, a + middle) == span_hashes(prefix, b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, np.maximum(middle - 1, low))
    depth, parent, first, last, deepest = (np.array(x) for x in interval_tree(np.append(0, low)))
    before = np.where(offset > 0, data[at - 1].astype(np.int64), -1 - name)
    changes = np.append(0, np.cumsum(before[1:] != before[:-1]))
    # An interval that is no maximal repeat passes its suffixes on to the next one above that is.
    maximal = np.where(changes[last] > changes[first], np.arange(len(depth)), parent)
    maximal[0] = 0
    while (maximal != maximal[maximal]).any():
        maximal = maximal[maximal]
    node = maximal[deepest]
    found = node > 0
    return maximal[parent], depth, node[found], piece[found], offset[found]


def suffix_groups(contents: list[bytes], length: int,
                  words: bool = False) -> list[tuple[int, int, int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``length`` bytes among pieces of text.

    Returns (group, parent, size in bytes, occurrences) with occurrences as
    (piece, offset). An occurrence stands in the longest group it belongs to;
    it also belongs to that group's parents. A parent of -1 is none.
    """
    above, depth, nodes, pieces, offsets = _repeats(contents, length, words)
    members: dict[int, list[tuple[int, int]]] = {}
    for node, *place in zip(nodes.tolist(), pieces.tolist(), offsets.tolist()):
        members.setdefault(node, []).append(tuple(place))
    for node in list(members):
        while node := int(above[node]):
            members.setdefault(node, [])
    return [(i, int(above[i]) or -1, int(depth[i]), found) for i, found in members.items()]


def _arrays(length: int, words: bool):
    names = ["bucket", "repeat", "parent", "size", "row", "start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"], MOST_BYTES):
            rows, starts, name = table["row"].to_numpy(), table["start"].to_numpy(), table["key"][0].as_py()
            above, depth, nodes, pieces, offsets = _repeats(table["content"].to_pylist(), length, words)
            for i in range(0, len(nodes), _TOGETHER):
                node, piece, offset = (x[i : i + _TOGETHER] for x in (nodes, pieces, offsets))
                columns = np.full(len(node), name), node, np.where(above[node] > 0, above[node], -1), depth[node]
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype(k.to_pandas_dtype())) for x, k in zip((*columns, rows[piece], starts[piece] + offset), kinds)], names)

    return run


def _crowded(length: int, words: bool):
    """Digests of every suffix's first bytes, for buckets that no task can hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, 1024) for batch in batches for at in range(0, batch.num_rows, 1024)):
            heads = []
            for content in batch["content"]:
                data = np.frombuffer(content.as_py(), _kind(words))
                at = np.arange(len(data) - length + 1)
                heads.append(span_hashes(prefix_hashes(data), at, at + length).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["start"], pa.array(heads, pa.list_(pa.int64()))], ["row", "start", "heads"])

    return run


def repeated_spans(documents: DataFrame, length: int, words: bool = False) -> DataFrame:
    """(row, start, end): bytes covered by strings of ``length`` bytes or more
    that also start elsewhere. ``row`` is the xxhash64 of doc_id and text. With
    ``words``, all three count words instead.

    Spans overlap where a repeat runs through several pieces.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    pieces = staged(texts.mapInArrow(
        _pieces(length, words), "row long, start int, size int, key long, digest long, loops boolean"), "pieces")
    shared = pieces.groupBy("key").agg(F.count("*").alias("n"), F.min("digest").alias("low"),
                                       F.max("digest").alias("high"), F.max("loops").alias("loop")).where("n > 1 or loop")
    found = staged(pieces.join(shared, "key").select("key", "digest", "row", "start", "size",
                                                     ((F.col("low") != F.col("high")) | F.col("loop")).alias("mixed")), "shared")
    mixed = found.where("mixed")
    kinds = staged(mixed.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "start", "size")).alias("first")), "kinds")
    crowded = kinds.groupBy("key").agg(((F.count("*") > MOST_PIECES) | (
        F.sum("first.size") > MOST_BYTES // np.dtype(_kind(words)).itemsize)).alias("crowded"))
    wanted = kinds.join(crowded, "key").groupBy(F.col("first.row").alias("row")).agg(
        F.collect_list(F.struct("first.start", "first.size", "key", "crowded")).alias("wanted"))
    contents = staged(texts.dropDuplicates(["row"]).join(wanted, "row").mapInArrow(
        _cut(words), "key long, crowded boolean, row long, start int, content binary"), "contents")
    grouped = contents.where("not crowded").select("key", "row", "start", "content").repartition(
        "key").sortWithinPartitions("key").mapInArrow(
        _arrays(length, words), "bucket long, repeat int, parent int, size int, row long, start int")
    heads = contents.where("crowded").select("row", "start", "content").mapInArrow(
        _crowded(length, words), "row long, start int, heads array<long>").select(
        "row", "start", F.posexplode("heads").alias("offset", "head"))
    often = heads.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head")
    span = lambda df, start, size: df.select("row", start.alias("start"), (start + size).alias("end"))
    start = F.col("start")
    return span(found.where("not mixed"), start, F.col("size")).union(
        span(mixed.join(kinds.where("copies > 1").select("key", "digest"), ["key", "digest"]), start, F.col("size"))
    ).union(span(grouped, start, F.col("size"))).union(
        span(heads.join(often, "head"), start + F.col("offset"), F.lit(length)))


def _covered(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs covered by spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _remove(names: list[str], words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["_text"], batch["_spans"]):
                data = as_bytes(text.as_py())
                removed = _covered(spans.as_py())
                if words and removed:
                    starts, ends = runs(~SPACE[data])
                    removed = [(int(starts[a]), int(ends[b - 1])) for a, b in removed]
                data = data.tobytes()
                edges = [0, *(x for span in removed for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), len(data) - len(kept), len(removed), hashlib.sha256(kept).hexdigest(),
                            kept.decode("utf-8", "ignore")))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in names), *(pa.array(x, k) for x, k in zip(columns, kinds))],
                [*names, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return run


def remove_repeats(documents: DataFrame, length: int = 400, keep: bool = False, words: bool = False) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` bytes covers.

    Returns, for every row, doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 of the bytes left and kept_text, in which characters cut
    in two are left out. All occurrences go, the first included. Matches stay
    inside a text. Null texts count as empty; a repeated row is a copy of the
    first. ``keep`` returns the other columns too, but for the text.

    With ``words``, ``length`` counts words, whatever white space parts them, and
    the white space around a cut stays.
    """
    spans = repeated_spans(documents, length, words).groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("_spans"))
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    names = [c for c in documents.columns if c not in ["text", *added]] if keep else ["doc_id"]
    rows = documents.select(*names, F.col("text").alias("_text"), F.xxhash64("doc_id", "text").alias("_row"))
    joined = rows.join(spans, rows["_row"] == spans["row"], "left").select(*names, "_text", "_spans")
    schema = T.StructType([*(rows.schema[name] for name in names), *(T.StructField(c, T.LongType()) for c in added[:3]),
                           *(T.StructField(c, T.StringType()) for c in added[3:])])
    return joined.mapInArrow(_remove(names, words), schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 repeated bytes."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
