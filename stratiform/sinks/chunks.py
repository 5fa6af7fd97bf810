"""Parquet files that get their final names from the tasks that write them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratiform.sinks import fs


def write_chunks(rows: DataFrame, chunk: str, path: str) -> None:
    """Write one Snappy file per value of the whole-number column ``chunk``: ``<path>/<chunk>=<value>/<value>.snappy.parquet``.

    A chunk is written batch by batch under a hidden name that readers skip, then renamed.  A task that runs again, or twice
    at once, ends with the same files.  The column itself is kept in the folder's name only.
    """
    fs.mkdirs(rows.sparkSession, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import parquet

        store, base = fs.task_store(path)
        current, writer, hidden = None, None, ""

        def finish() -> None:
            writer.close()
            target = f"{base}/{chunk}={current}/{current}.snappy.parquet"
            if fs.is_file(store, target):
                store.delete_file(hidden)  # another attempt of this task was faster
            else:
                store.move(hidden, target)

        for batch in batches:
            values = batch.column(chunk).to_numpy()
            data = batch.drop_columns([chunk])
            cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if values[start] != current:
                    if writer:
                        finish()
                    current = int(values[start])
                    store.create_dir(f"{base}/{chunk}={current}", recursive=True)
                    hidden = f"{base}/{chunk}={current}/.{uuid.uuid4().hex}"
                    writer = parquet.ParquetWriter(hidden, data.schema, filesystem=store, compression="snappy")
                writer.write_batch(data.slice(start, end - start))
            yield batch.slice(0, 0).select([chunk])
        if writer:
            finish()

    rows.repartition(chunk).sortWithinPartitions(chunk).mapInArrow(write, f"{chunk} long").count()
