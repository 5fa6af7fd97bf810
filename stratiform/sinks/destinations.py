"""Append targets: a workspace table or a database table over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from stratiform.sinks.workspace import LOADS, Workspace


def warehouse_write(df: DataFrame, fmt: str, options: dict, mode: str = "append") -> None:
    """Write to a warehouse table through the connector ``fmt`` (for example a staging-bucket load)."""
    df.write.format(fmt).options(**options).mode(mode).save()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 10000) -> None:
    """Append to a database table with batched inserts from every task."""
    props = {"batchsize": str(batchsize), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


@dataclass
class WorkspaceDestination:
    """Appends to loads tables of a workspace; each append is its own committed version."""
    ws: Workspace
    prefix: str = ""

    def append(self, name: str, df: DataFrame) -> DataFrame:
        table = f"{self.prefix}{name}"
        self.ws.ensure(table, df.schema, LOADS)
        staged = self.ws.stage_append(table, df)
        self.ws.commit([staged])
        return self.ws.read_load(table, staged.state.version)


@dataclass
class JdbcDestination:
    """Appends to same-named tables of a database; returns the appended batch as written."""
    url: str
    properties: dict = field(default_factory=dict, repr=False)  # holds the password

    def append(self, name: str, df: DataFrame) -> DataFrame:
        jdbc_append(df, self.url, name, self.properties)
        return df
