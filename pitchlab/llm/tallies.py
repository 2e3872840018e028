"""Counts per key, added up inside a task before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

_ROWS_HELD = 1_000_000


def added_up(parts: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """One row per distinct ``keys`` with the sums of all other columns.

    A task holds about a million rows. When more keys than half of that differ,
    it passes them on and starts afresh, so a key can come out more than once
    and whoever reads the rows must add them up again.
    """
    held: list[pa.RecordBatch] = []
    n = 0

    def merged() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        sums = [c for c in table.column_names if c not in keys]
        out = table.group_by(list(keys), use_threads=False).aggregate([(c, "sum") for c in sums])
        out = out.rename_columns([c.removesuffix("_sum") if c not in keys else c for c in out.column_names])
        return out.select(table.column_names).combine_chunks().to_batches(max_chunksize=50_000)

    for part in parts:
        held.append(part)
        n += part.num_rows
        if n > _ROWS_HELD:
            held = merged()
            n = sum(b.num_rows for b in held)
            if n > _ROWS_HELD // 2:
                yield from held
                held, n = [], 0
    if held:
        yield from merged()
