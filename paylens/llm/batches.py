"""Reading text columns from Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

MOST_BYTES = 1 << 21


def text_pieces(batches: Iterator[pa.RecordBatch], text_column: str = "text",
                most_bytes: int = MOST_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Rows and their UTF-8 texts (None for null), a few megabytes at a time.

    One text longer than ``most_bytes`` forms a piece of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text_column))
        sizes = pc.binary_length(column).fill_null(0).to_pylist()
        start = total = 0
        for row, size in enumerate(sizes):
            if row > start and total + size > most_bytes:
                yield _piece(batch, column, start, row)
                start, total = row, 0
            total += size
        if start < len(sizes):
            yield _piece(batch, column, start, len(sizes))


def _piece(batch: pa.RecordBatch, column: pa.Array, start: int, end: int):
    texts = column.slice(start, end - start)
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return batch.slice(start, end - start), texts.cast(kind).to_pylist()


def output(columns: dict[str, tuple[list, pa.DataType]]) -> pa.RecordBatch:
    """A record batch from named value lists and their types."""
    return pa.record_batch([pa.array(values, kind) for values, kind in columns.values()], names=list(columns))
