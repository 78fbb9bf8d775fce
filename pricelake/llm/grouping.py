"""Whole groups out of a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def boundaries(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of every group of a table that is sorted by integer keys."""
    columns = [table[k].to_numpy() for k in keys]
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(changed)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], max_bytes: int) -> Iterator[pa.Table]:
    """Join batches into tables that end where a group ends.

    A table is passed on when it holds ``max_bytes`` or more, so memory is that
    much plus one group.
    """
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        step = max(1, batch.num_rows * max_bytes // max(1, 4 * batch.nbytes))
        for at in range(0, batch.num_rows, step):
            piece = batch.slice(at, step)
            waiting.append(piece)
            size += piece.nbytes
            if size < max_bytes:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            last = int(boundaries(table, keys)[-1])
            if last:
                yield table.slice(0, last)
                rest = pa.concat_tables([table.slice(last)]).combine_chunks()
                waiting = rest.to_batches()
                size = rest.nbytes
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        if table.num_rows:
            yield table
