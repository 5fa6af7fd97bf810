"""Database sources.

A keyed source is read in parallel: the keys between the stored mark and the
upper key are cut into ``num_partitions`` ranges of about as many rows each,
and the range filter itself is pushed into the database.
The largest key is computed by the database, not by Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


PIECES = 4096  # counted at a time when a key range is cut


def even_cuts(count: Callable[[int, int, int], list[tuple[int, int]]], lower: int, upper: int, parts: int) -> list[int]:
    """Keys that cut ``(lower, upper]`` into at most ``parts`` ranges of about as many rows each.

    ``count(lower, upper, width)`` gives the rows per piece of ``width`` keys.
    Pieces that hold more than half a part are counted again in finer pieces, down to single keys.
    """
    def spread(lo: int, hi: int, most: float | None = None):
        width = max(1, -(-(hi - lo) // PIECES))
        counted = sorted(count(lo, hi, width))
        most = most or sum(rows for _, rows in counted) / parts / 2
        for piece, rows in counted:
            start, end = lo + piece * width, min(lo + (piece + 1) * width, hi)
            if rows > most and end - start > 1:
                yield from spread(start, end, most)
            else:
                yield end, rows

    ends = list(spread(lower, upper))
    part, seen, full, cuts = sum(rows for _, rows in ends) / parts, 0, 1, []
    for end, rows in ends[:-1]:
        seen += rows
        if seen >= full * part:
            cuts.append(end)
            full = int(seen / part) + 1
    return cuts


def range_predicates(key: str, cuts: list[int]) -> list[str]:
    """SQL conditions that together hold for every row exactly once; rows without a key go with the first."""
    if not cuts:
        return ["1 = 1"]
    inner = [f"{key} > {a} AND {key} <= {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{key} <= {cuts[0]} OR {key} IS NULL", *inner, f"{key} > {cuts[-1]}"]


@dataclass
class JdbcTable:
    """A database table reached through JDBC."""
    url: str
    table: str
    properties: dict = field(default_factory=dict, repr=False)  # holds the password

    def read(self, spark: SparkSession, key: str | None = None, lower: int | None = None,
             upper: int | None = None, num_partitions: int = 1) -> DataFrame:
        if key and lower is not None and upper is not None and num_partitions > 1:
            cuts = even_cuts(lambda lo, hi, width: self.key_counts(spark, key, lo, hi, width), int(lower), int(upper), num_partitions)
            return spark.read.jdbc(self.url, self.table, predicates=range_predicates(self.quoted(spark, key), cuts),
                                   properties=self.properties)
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def quoted(self, spark: SparkSession, name: str) -> str:
        return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(name)

    def query(self, spark: SparkSession, text: str) -> DataFrame:
        return spark.read.format("jdbc").option("url", self.url).option("query", text).options(**self.properties).load()

    def max_key(self, spark: SparkSession, key: str):
        return self.query(spark, f"SELECT MAX({self.quoted(spark, key)}) AS hi FROM {self.table}").first()["hi"]

    def key_counts(self, spark: SparkSession, key: str, lower: int, upper: int, width: int) -> list[tuple[int, int]]:
        """(piece, rows) counted by the database, where piece p holds the keys above ``lower + p * width`` up to the next."""
        name = self.quoted(spark, key)
        piece = f"FLOOR(({name} - {lower + 1}) / {width})"
        text = f"SELECT {piece} AS piece, COUNT(*) AS n FROM {self.table} WHERE {name} > {lower} AND {name} <= {upper} GROUP BY {piece}"
        return [(int(row[0]), int(row[1])) for row in self.query(spark, text).collect()]


def mysql_table(settings: dict, driver: str = "com.mysql.cj.jdbc.Driver") -> JdbcTable:
    """The MySQL table that a job's decoded settings name; without a port the driver's own is used."""
    port = "" if settings["jdbc_port"] is None else f":{settings['jdbc_port']}"
    url = f"jdbc:mysql://{settings['jdbc_hostname'].strip()}{port}/{settings['database']}"
    login = {"user": settings["username"], "password": settings["password"], "driver": driver}
    return JdbcTable(url, settings["table_"], login)


@dataclass
class FileTable:
    """A table held as files (Parquet by default), read the same way as a database table."""
    path: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, key: str | None = None, lower: int | None = None,
             upper: int | None = None, num_partitions: int = 1) -> DataFrame:
        return spark.read.format(self.fmt).options(**self.options).load(self.path)

    def max_key(self, spark: SparkSession, key: str):
        return self.read(spark).agg(F.max(key).alias("hi")).first()["hi"]


def key_range(key: str, above=None, up_to=None, lo=None, below=None) -> Column:
    """Predicate on ``key``: strictly above ``above``, at most ``up_to``, at least ``lo``, under ``below``."""
    cond = F.col(key).isNotNull()
    if above is not None:
        cond = cond & (F.col(key) > F.lit(above))
    if up_to is not None:
        cond = cond & (F.col(key) <= F.lit(up_to))
    if lo is not None:
        cond = cond & (F.col(key) >= F.lit(lo))
    if below is not None:
        cond = cond & (F.col(key) < F.lit(below))
    return cond


def jdbc_scan(spark: SparkSession, source, key: str | None = None, above=None, up_to=None,
              num_partitions: int = 1) -> DataFrame:
    """Rows of ``source`` with ``above < key <= up_to``; the predicate reaches the database."""
    df = source.read(spark, key, above if above is not None else 0, up_to, num_partitions)
    if key is None or (above is None and up_to is None):
        return df
    return df.where(key_range(key, above=above, up_to=up_to))


def jdbc_max_key(spark: SparkSession, source, key: str):
    """The largest ``key`` of ``source`` (None for an empty table)."""
    return source.max_key(spark, key)
