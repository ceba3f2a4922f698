"""Serialization of Arrow tables to opaque binary values that Spark passes between tasks without per-row work."""

from __future__ import annotations

import pyarrow as pa


def compressed(table: pa.Table) -> bytes:
    """Serialize a table and its schema to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def expanded(content: bytes | pa.Buffer) -> pa.Table:
    """Deserialize a table produced by ``compressed``."""
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
