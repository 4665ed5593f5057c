"""Rows packed into blocks of compressed bytes, which travel in a fraction of the room they need one by one."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches' rows in tables of at most so many."""
    held, n = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            if n + piece.num_rows > rows:
                yield pa.Table.from_batches(held)
                held, n = [], 0
            held.append(piece)
            n += piece.num_rows
    if held:
        yield pa.Table.from_batches(held)


def packed(table: pa.Table) -> bytes:
    """A table as compressed bytes, each distinct text of a column written once."""
    for i, field in enumerate(table.schema):
        if pa.types.is_string(field.type):
            table = table.set_column(i, field.name, table.column(i).combine_chunks().dictionary_encode())
    table = table.combine_chunks()
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def unpacked(column: pa.ChunkedArray) -> pa.Table:
    """The table that the first value of a binary column holds."""
    table = pa.ipc.open_stream(column[0].as_buffer()).read_all().combine_chunks()
    for i, field in enumerate(table.schema):
        if pa.types.is_dictionary(field.type):
            table = table.set_column(i, field.name, table.column(i).combine_chunks().dictionary_decode())
    return table
