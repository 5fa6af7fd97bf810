"""Web archives (WARC 1.1): write pages as records, keep an index of them, and read chosen records back.

Each write task fills archives of its own and returns one index row per record:
archive, byte offset, length, URL and payload digest.  Reading starts from index
rows.  They are sorted by place, and neighbouring byte ranges become one read.
Records are compressed one by one, so a range can be read without what stands
before it.  Archive names are unique per task attempt: a task that runs again
leaves an archive that no index row names.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.session import new_workspace_path

INDEX = "archive string, offset long, length long, url string, digest string, key long"
RECORD = ("key long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
          "payload string")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record(key, url, payload: bytes, digest: str, original, date: str) -> bytes:
    name = lambda k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{k}/{digest}')}>"
    body = HTTP_HEAD + (payload if original is None else b"")
    head = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": name(key), "WARC-Date": date,
            "WARC-Target-URI": "".join(c if " " < c < "\x7f" or c > "\xa0" else "%{:02X}".format(ord(c)) for c in url or ""),
            "WARC-Payload-Digest": f"sha256:{digest}", "Payload-Length": len(payload), "Record-Key": key,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if original is not None:
        head |= {"WARC-Refers-To": name(original), "WARC-Profile": REVISIT_PROFILE, "Refers-To-Key": original}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None and v != "")
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 100, archive_bytes: int = 1 << 30, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page below ``folder`` and return the index (lazily: the write runs with it).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest key is a full response and the others are revisits of it.  Rows
    that repeat that smallest key are full responses too, and rows without a key
    are revisits unless no copy has one.  NULL html is an empty payload.
    """
    pages = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    first = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("key").alias("original"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    planned = pages.join(first, "digest", "left").withColumn(
        "original", F.when(~F.col("original").eqNullSafe(F.col("key")), F.col("original")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        out, place, path = None, 0, ""
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or place >= archive_bytes:
                        if out is not None:
                            out.close()
                        path, place = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{path}", compression=None)
                    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
                    data = pack.compress(_record(row["key"], row["url"], row["html"].encode(), row["digest"],
                                                 row["original"], date)) + pack.flush()
                    out.write(data)
                    index.append((path, place, len(data), row["url"], row["digest"], row["key"]))
                    place += len(data)
                yield _batch(index, INDEX)
        finally:
            if out is not None:
                out.close()

    return planned.select("key", "url", "html", "digest", "original").mapInArrow(run, INDEX)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _parse(data: bytes) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload has another digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return (number("Record-Key"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("Refers-To-Key"), digest,
            number("Payload-Length"), payload.decode() if fields["WARC-Type"] == "response" else None)


def read_records(index: DataFrame, folder: str, task_bytes: int = 64 << 20, gap: int = 1 << 16,
                 most: int = 8 << 20) -> DataFrame:
    """Read the records that ``index`` rows name from the archives below ``folder``.

    Rows are sorted by archive and offset.  Ranges at most ``gap`` bytes apart
    are fetched together, up to ``most`` bytes at once.  Revisits have no
    payload of their own; their digest and size are those of the full payload.
    A response whose payload does not match its digest fails the job.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // task_bytes))
    placed = (index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
              .sortWithinPartitions("archive", "offset"))

    def fetch(store, root, run):
        with store.open_input_file(f"{root}/{run[0][0]}") as file:
            start = run[0][1]
            data = file.read_at(run[-1][1] + run[-1][2] - start, start)
        return _batch([_parse(zlib.decompress(data[o - start:o - start + n], 31)) for _, o, n in run], RECORD)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        run: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if run and (row[0] != run[-1][0] or row[1] > run[-1][1] + run[-1][2] + gap
                            or row[1] + row[2] - run[0][1] > most):
                    yield fetch(store, root, run)
                    run = []
                run.append(row)
        if run:
            yield fetch(store, root, run)

    return placed.mapInArrow(read, RECORD)


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every page, store the index beside the archives, and read all records back."""
    spark = pages.sparkSession
    folder = folder or new_workspace_path(spark, "archives")
    write_archives(pages, f"{folder}/warc").write.parquet(f"{folder}/index")
    return read_records(spark.read.parquet(f"{folder}/index"), f"{folder}/warc")
