"""Token ids as Arrow files of equal-length sequences, laid out for memory-mapped training.

The ids of all documents form one stream in key order, every document closed by
an end id.  Each write task holds a range of keys and writes one Arrow file: batches of
fixed-size lists, ``ids`` and ``mask`` (1: a real id, 0: padding after the file's
last document), the ids in the smallest type that holds the vocabulary.  Sequence *i* of a file therefore lies at a known place and is
read without copying or decoding.  A second small file says where documents start.
File names are unique per task attempt, and the list of files, written last,
names only those of attempts that counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratiform.llm import bpe

BATCH_SEQUENCES = 256
KEPT_PIECES = 600_000
FILES = "part long, name string, tokens long, documents long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


class SequenceFile:
    """Random access to the sequences of one file: ``file[i]`` is (ids, mask), views into the mapped file."""

    def __init__(self, path: str):
        store, place = _store(path)
        source = pa.memory_map(place) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(place)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size

    def batch(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and masks of one batch, a row per sequence."""
        columns = self.reader.get_batch(number).columns
        return tuple(c.flatten().to_numpy().reshape(-1, self.length) for c in columns)

    def __len__(self) -> int:
        full = self.reader.num_record_batches
        return (full - 1) * BATCH_SEQUENCES + self.reader.get_batch(full - 1).num_rows if full else 0

    def __getitem__(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        if not 0 <= place < len(self):
            raise IndexError(place)
        ids, mask = self.batch(place // BATCH_SEQUENCES)
        return ids[place % BATCH_SEQUENCES], mask[place % BATCH_SEQUENCES]

    def tokens(self, start: int, end: int) -> bytes:
        """Ids ``start`` to ``end`` of the file's stream as little-endian 32-bit numbers."""
        size, parts = BATCH_SEQUENCES * self.length, []
        while start < end:
            ids = self.batch(start // size)[0].ravel()
            parts.append(ids[start % size:start % size + end - start].astype("<u4").tobytes())
            start = (start // size + 1) * size
        return b"".join(parts)


class _Writer:
    """Cuts a stream of ids into batches of sequences."""

    def __init__(self, sink, length: int, id_bits: int):
        self.kinds = [pa.list_({16: pa.uint16(), 32: pa.uint32()}[id_bits], length), pa.list_(pa.uint8(), length)]
        self.schema = pa.schema(list(zip(["ids", "mask"], self.kinds)))
        self.file, self.length, self.id_bits, self.held, self.waiting = pa.ipc.new_file(sink, self.schema), length, id_bits, [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        size = BATCH_SEQUENCES * self.length
        if self.waiting >= size:
            ids = np.concatenate(self.held)
            for start in range(0, len(ids) - size + 1, size):
                self._write(ids[start:start + size], size)
            rest = ids[len(ids) // size * size:]
            self.held, self.waiting = [rest], len(rest)

    def _write(self, ids: np.ndarray, real: int) -> None:
        if int(ids.max()) >> self.id_bits:
            raise ValueError(f"id {ids.max()} needs more than {self.id_bits} bits")
        ids, mask = ids.astype(f"uint{self.id_bits}"), (np.arange(len(ids)) < real).astype(np.uint8)
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(v), type=k) for v, k in zip((ids, mask), self.kinds)], schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            ids = np.concatenate(self.held)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end: int = 1, id_bits: int = 16,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``text`` and write it below ``folder`` in ascending order of ``key``; returns the list of files.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor can read.  Ids are stored in ``id_bits`` (16 or 32) bits, and
    an id that doesn't fit ends the job.  NULL and empty
    texts are an end id alone.  Rows without a key come first, and rows with one
    key stand together, ordered by a hash of their text.  An empty table gives no files.
    """
    placed = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
              .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        out, keys, sizes, name = None, [], [], f"{uuid.uuid4().hex}.arrow"
        coder, closing = bpe.Encoder(tokenizer), np.int32(end).tobytes()
        for batch in batches:
            if batch.num_rows and out is None:
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(f"{root}/{name}", compression=None)
                out = _Writer(sink, length, id_bits)
            keys.append(batch.column("key"))
            for value in batch.column("text"):
                if len(coder) > KEPT_PIECES:
                    coder.clear()
                ids = np.frombuffer(coder.encode(value.as_py() or "") + closing, np.int32)
                sizes.append(len(ids))
                out.add(ids)
        if out is not None:
            out.close()
            sink.close()
            sizes = np.array(sizes, np.int64)
            places = pa.table({"key": pa.chunked_array(keys), "first": np.cumsum(sizes) - sizes, "n": sizes})
            with store.open_output_stream(f"{root}/{name}.documents", compression=None) as sink, pa.ipc.new_file(sink, places.schema) as file:
                file.write_table(places, max_chunksize=1 << 16)
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "tokens": int(sizes.sum()), "documents": len(sizes)}])

    placed.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return file_list(docs.sparkSession, folder)


def file_list(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder`` in stream order: ``name``, ``start`` (ids before the file), ``tokens`` and ``documents``.

    There is one row per write task, few enough for a running sum in one place.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")
    return spark.read.schema(FILES).parquet(f"{folder}/files").select("name", start, "tokens", "documents")


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """``key, start, tokens`` of every document in ``files``: its ids as little-endian 32-bit numbers, the end id included.

    ``start`` counts the ids of all documents before it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for name, base in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                data = SequenceFile(f"{folder}/{name}")
                with store.open_input_file(f"{root}/{name}.documents") as source:
                    places = pa.ipc.open_file(source)
                    for number in range(places.num_record_batches):
                        part = places.get_batch(number)
                        for at in range(0, part.num_rows, 1000):
                            some = part.slice(at, 1000)
                            first, n = some.column("first").to_numpy(), some.column("n").to_numpy()
                            ids = [data.tokens(a, b) for a, b in zip(first.tolist(), (first + n).tolist())]
                            yield pa.RecordBatch.from_arrays([some.column("key"), pa.array(first + base), pa.array(ids, pa.binary())],
                                                             ["key", "start", "tokens"])

    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(tasks, files.count()), "name").mapInArrow(read, "key long, start long, tokens binary")
