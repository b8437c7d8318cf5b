"""Tables that keep their rows as Arrow record batches, for jobs that read the same rows in Python many times.

Turning rows into Arrow takes most of the time of a short pass.  Here it is done once: each row of the packed table is a
whole batch, and a pass reads its columns without another conversion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "record_batch"


def pack_batches(rows: DataFrame) -> DataFrame:
    """``rows`` with one binary value for every batch of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as stream:
                    stream.write_batch(batch)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=[PACKED])

    return rows.mapInArrow(run, f"{PACKED} binary")


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of rows in a task, whether its table is packed or not; empty ones are left out."""
    for batch in batches:
        if batch.schema.names == [PACKED]:
            for packed in batch.column(0):
                with pa.ipc.open_stream(packed.as_buffer()) as stream:
                    yield from stream
        elif batch.num_rows:
            yield batch
