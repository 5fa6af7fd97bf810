"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any Hadoop-supported store (local, HDFS, object stores) because
they go through the same FileSystem Spark itself uses for reading and writing.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.functions.paths import archive_path_of


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the direct children of ``path``; empty if it is missing."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p)]


def input_names(df: DataFrame) -> set[str]:
    """Names of the files that a DataFrame reads, handed over as one text, as there may be very many."""
    join = df.sparkSession.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join
    return {unquote(uri.rsplit("/", 1)[-1]) for uri in join("\n", df._jdf.inputFiles()).split("\n") if uri}


def names(spark: SparkSession, path: str) -> set[str]:
    """Names of the visible files in a folder, which may hold very many."""
    return input_names(spark.read.format("binaryFile").load(path)) if exists(spark, path) else set()


def file_ids(spark: SparkSession, path: str) -> dict[str, str]:
    """Name, size and modification time of the visible files in a folder, by name; see :func:`file_id`.

    Tasks look the files up and read none of them.
    """
    if not exists(spark, path):
        return {}
    name = F.substring_index("path", "/", -1)
    found = spark.read.format("binaryFile").load(path).select(name, F.concat_ws(" ", name, "length", F.unix_millis("modificationTime")))
    return dict(map(tuple, found.collect()))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; raises when the store refuses."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def archive(spark: SparkSession, path: str, zone: str) -> str:
    """Move a file into the folder ``zone`` under its name, or the next free ``name.N`` if that is taken."""
    wanted = archive_path_of(path, zone)
    target, copy = wanted, 1
    while exists(spark, target):
        copy += 1
        target = f"{wanted}.{copy}"
    rename(spark, path, target)
    return target


def task_store(path: str):
    """(store, path in it) of a folder, for use inside a task, where there is no Hadoop FileSystem."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def is_file(store, path: str) -> bool:
    return store.get_file_info(path).is_file


def archive_all(spark: SparkSession, folder: str, files: list[str], zone: str) -> None:
    """Move files of ``folder`` into ``zone`` from tasks, each under its name or the next free ``name.N``.

    A task that runs again finds moved files in place and goes on.  After a stop, the files that are left move
    with the next call.
    """
    if not files:
        return
    mkdirs(spark, zone)
    taken, moves = names(spark, zone), []
    for name in files:
        target, copy = name, 1
        while target in taken:
            copy += 1
            target = f"{name}.{copy}"
        taken.add(target)
        moves.append((name, target))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, source), (_, target) = task_store(folder), task_store(zone)
        for batch in batches:
            for old, new in zip(*(c.to_pylist() for c in batch.columns)):
                before, after = f"{source}/{old}", f"{target}/{new}"
                if is_file(store, before):
                    store.move(before, after)
                elif not is_file(store, after):
                    raise FileNotFoundError(before)
            yield batch.slice(0, 0)

    tasks = min(len(moves), 4 * spark.sparkContext.defaultParallelism)
    spark.createDataFrame(moves, "old string, new string").repartition(tasks).mapInArrow(move, "old string, new string").count()


def file_id(spark: SparkSession, path: str) -> str:
    """Name, size and modification time of a file: a name that lands again is another file."""
    fs, p = _fs_and_path(spark, path)
    status = fs.getFileStatus(p)
    return f"{p.getName()} {status.getLen()} {status.getModificationTime()}"


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so readers see either nothing or the whole file.

    The text goes to a hidden temporary name first and is then renamed, which
    is atomic on HDFS and local file systems.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        raise FileExistsError(path)
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text_atomic`."""
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
