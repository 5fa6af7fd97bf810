"""Versioned Parquet tables with one atomic commit point per run.

Plain Parquet has no MERGE, UPDATE or time travel, so a workspace keeps, for
every table it holds, numbered versions that stay readable:

* a **snapshot** table writes each version as its own folder
  (gold, state tables, full copies);
* a **loads** table appends one folder per run; version ``v`` is the union
  of the loads committed up to ``v`` since the last truncation (bronze, silver,
  warehouse tables).

Every staged folder is new (``v=N/<attempt>`` or ``load_id=N/<attempt>``) and
only becomes visible when a small catalog manifest
(``_catalog/commit-S.json``, one entry per table listing its data folders) is
published.  A run that stops before its commit leaves every earlier version
unchanged and its folders unreferenced; its retry writes fresh folders under
the same version numbers, so nothing is lost, loaded twice or deleted.
Several tables staged together change together.  Each workspace has a single
writer at a time.

Rows can also leave every version at once (:meth:`Workspace.rewrite_without`).
The folders that held them are written anew, and the newest manifest says which
folder stands for which.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.sinks import fs

SNAPSHOT = "snapshot"
LOADS = "loads"


@dataclass(frozen=True)
class TableState:
    name: str
    layout: str
    version: int
    first_load: int | None
    schema: T.StructType
    key: str | None = None
    max_key: int | None = None
    progress: str | None = None
    data: tuple = ()


@dataclass(frozen=True)
class Staged:
    """A written but not yet committed table version."""
    state: TableState
    rows: int | None = None
    batch_max: int | None = None


class Workspace:
    """A folder of versioned tables with a catalog of their committed state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: dict[str, TableState] | None = None
        self._moved: dict[str, str | None] = {}
        self._seq: int | None = None

    # ------------------------------------------------------------------ paths
    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @property
    def catalog_path(self) -> str:
        return f"{self.root}/_catalog"

    # ------------------------------------------------------------------ catalog
    # The catalog is one small JSON manifest per commit (``commit-<S>.json``,
    # one entry per table).  Manifests are published by an atomic rename and
    # never rewritten, so the newest one is the committed state and older ones
    # are the history used to read earlier versions.
    def _manifest(self, seq: int) -> str:
        return f"{self.catalog_path}/commit-{seq:010d}.json"

    def _seqs(self) -> list[int]:
        return sorted(int(n[len("commit-"):-len(".json")]) for n, is_dir in fs.list_dir(self.spark, self.catalog_path)
                      if not is_dir and n.startswith("commit-") and n.endswith(".json"))

    def _entries(self, seq: int) -> list[dict]:
        return json.loads(fs.read_text(self.spark, self._manifest(seq)))

    def _load(self, seq: int) -> dict[str, TableState]:
        entries = [e for e in self._entries(seq) if "name" in e]
        return {e["name"]: TableState(e["name"], e["layout"], e["version"], e["first_load"],
                                      T.StructType.fromJson(e["schema"]), e.get("key"), e["max_key"], e["progress"],
                                      tuple(e.get("data", ())))
                for e in entries}

    def state(self, refresh: bool = False) -> dict[str, TableState]:
        """Committed state of every table, read once and then kept up to date."""
        if self._state is None or refresh:
            seqs = self._seqs()
            self._seq = seqs[-1] if seqs else None
            self._state = self._load(self._seq) if seqs else {}
            self._moved = next((e["moved"] for e in self._entries(self._seq) if "moved" in e), {}) if seqs else {}
        return self._state

    @staticmethod
    def _entry(t: TableState) -> dict:
        return {"name": t.name, "layout": t.layout, "version": t.version, "first_load": t.first_load,
                "schema": t.schema.jsonValue(), "key": t.key, "max_key": t.max_key, "progress": t.progress,
                "data": list(t.data)}

    def has(self, name: str) -> bool:
        return name in self.state()

    def table(self, name: str) -> TableState:
        st = self.state()
        if name not in st:
            raise KeyError(f"table {name!r} is not in workspace {self.root}")
        return st[name]

    def commit(self, staged: list[Staged] | tuple = (), progress: dict | None = None, moved: dict | None = None) -> int:
        """Make staged versions, progress notes and rewritten folders visible in one step."""
        new = dict(self.state())
        for s in staged:
            new[s.state.name] = s.state
        for name, note in (progress or {}).items():
            new[name] = replace(new[name], progress=note)
        moved = moved or {}
        return self._publish(new, {old: moved.get(now, now) for old, now in self._moved.items()} | moved)

    def _publish(self, new: dict[str, TableState], moved: dict[str, str | None]) -> int:
        seq = 0 if self._seq is None else self._seq + 1
        entries = [self._entry(t) for t in new.values()] + ([{"moved": moved}] if moved else [])
        fs.write_text_atomic(self.spark, self._manifest(seq), json.dumps(entries))
        self._state, self._seq, self._moved = new, seq, moved
        return seq

    # ------------------------------------------------------------------ tables
    def create(self, name: str, schema: T.StructType, layout: str = SNAPSHOT, commit: bool = True,
               key: str | None = None) -> Staged:
        """Declare an empty table; its version 0 is the empty table.

        The largest ``key`` of a loads table is kept up to date by every load, whichever job adds it.
        """
        if layout not in (SNAPSHOT, LOADS):
            raise ValueError(f"unknown layout {layout!r}")
        st = Staged(TableState(name, layout, 0, 1 if layout == LOADS else None, schema, key))
        if commit:
            self.commit([st])
        return st

    def drop(self, names) -> None:
        """Remove tables from the catalog in one commit, e.g. before rebuilding a layer.

        Their folders are left in place (nothing is deleted); earlier manifests
        still describe them.
        """
        self._publish({n: t for n, t in self.state().items() if n not in set(names)}, self._moved)

    def ensure(self, name: str, schema: T.StructType, layout: str = SNAPSHOT) -> None:
        if not self.has(name):
            self.create(name, schema, layout)

    def _history(self, name: str, version: int) -> TableState:
        cur = self.table(name)
        if version == cur.version:
            return cur
        for seq in reversed([q for q in self._seqs() if q <= self._seq]):
            past = self._load(seq).get(name)
            if past is not None and past.version == version:
                return past
        raise ValueError(f"table {name!r} has no version {version}")

    def same_data(self, name: str, version: int) -> bool:
        """True when no load or rewrite changed the table's files since ``version``."""
        return self._history(name, version).data == self.table(name).data

    def added_since(self, name: str, version: int) -> DataFrame | None:
        """The rows that loads have added since ``version``, or None if earlier rows were also replaced."""
        then, now = self._history(name, version).data, self.table(name)
        return self._read(now.schema, [d for d in now.data if d not in then]) if set(then) <= set(now.data) else None

    def versions(self, name: str) -> range:
        return range(0, self.table(name).version + 1)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest committed one)."""
        cur = self.table(name)
        v = cur.version if version is None else int(version)
        if v < 0 or v > cur.version:
            raise ValueError(f"table {name!r} has versions 0..{cur.version}, not {v}")
        st = self._history(name, v)
        return self._read(st.schema, st.data)

    def _data_path(self, entry: str) -> str:
        return f"{self.root}/tables/{entry}"

    def folders(self, entries) -> dict[str, str]:
        """Where the rows of data folders lie now; folders left without rows are missing."""
        now = {e: self._moved.get(e, e) for e in entries}
        return {e: self._data_path(at) for e, at in now.items() if at is not None}

    def _read(self, schema: T.StructType, entries) -> DataFrame:
        paths = self.folders(entries).values()
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def stage_replace(self, name: str, keys: DataFrame, key: str, change) -> Staged:
        """Next version of a loads table in which ``change(rows)`` stands for the rows whose ``key`` is in ``keys``.

        Only folders that hold such rows are written anew, together with the new rows; all others stay as they are.
        """
        cur = self.table(name)
        places, hit = self.folders(cur.data), set()
        if places:
            inside = F.regexp_extract(F.col("_metadata.file_path"), f"/tables/({name}/.*)/[^/]*$", 1)
            found = self.read(name).select(key, inside.alias("folder")).join(keys.select(key), key, "left_semi")
            hit = {self._data_path(r[0]) for r in found.select("folder").distinct().collect()}
        touched = [e for e, path in places.items() if path in hit]
        rows = self._read(cur.schema, touched)
        new = rows.join(keys.select(key), key, "left_anti").unionByName(change(rows.join(keys.select(key), key, "left_semi")))
        staged = self.stage_append(name, new)
        return replace(staged, state=replace(staged.state, data=tuple(d for d in staged.state.data if d not in touched)))

    def rewrite_without(self, name: str, gone: DataFrame, key: str) -> dict[str, str | None]:
        """Write every folder of any version of a table anew that holds rows whose ``key`` is in ``gone``, without these rows.

        Folders without such rows stay.  Returns which folder stands for which (None: no rows are
        left), for :meth:`commit`; until then nothing changes.  The old folders are not deleted.
        """
        schema = self.table(name).schema
        history = [self._load(seq).get(name) for seq in self._seqs()]
        places = self.folders(dict.fromkeys(d for st in history if st for d in st.data))
        if not places:
            return {}
        rows = self.spark.read.schema(schema).parquet(*places.values())
        inside = F.regexp_extract(F.col("_metadata.file_path"), f"/tables/({name}/.*)/[^/]*$", 1)
        hit = {r[0] for r in rows.select(key, inside.alias("folder")).join(gone.select(key), key, "left_semi").select("folder").distinct().collect()}
        places = {e: path.removeprefix(f"{self.root}/tables/") for e, path in places.items()}
        touched = [e for e, at in places.items() if at in hit]
        if not touched:
            return {}
        folder, path = self._new_folder(name, "rewritten")
        parts = self.spark.createDataFrame([(places[e], n) for n, e in enumerate(touched)], "folder string, part int")
        kept = (self.spark.read.schema(schema).parquet(*[self._data_path(places[e]) for e in touched]).withColumn("folder", inside)
                .join(F.broadcast(parts), "folder").drop("folder").join(gone.select(key), key, "left_anti"))
        kept.select(*schema.names, "part").write.partitionBy("part").parquet(path)
        left = {n for n, is_dir in fs.list_dir(self.spark, path) if is_dir}
        return {old: f"{folder}/part={n}" if f"part={n}" in left else None for n, e in enumerate(touched) for old in (e, places[e])}

    def replaced_folders(self) -> list[str]:
        """Folders that :meth:`rewrite_without` has replaced.  No version reads them; whoever owns the storage may delete them."""
        self.state()
        return [self._data_path(old) for old in self._moved]

    def _new_folder(self, name: str, label: str) -> tuple[str, str]:
        folder = f"{name}/{label}/{uuid.uuid4().hex}"
        return folder, self._data_path(folder)

    def stage_snapshot(self, name: str, df: DataFrame) -> Staged:
        """Write ``df`` as the whole next version of a table (not yet visible)."""
        cur = self.table(name)
        v = cur.version + 1
        loads = cur.layout == LOADS
        folder, path = self._new_folder(name, f"load_id={v}" if loads else f"v={v}")
        df.write.parquet(path)
        return Staged(replace(cur, version=v, schema=df.schema, first_load=v if loads else None, data=(folder,)))

    def stage_append(self, name: str, df: DataFrame, key: str | None = None) -> Staged:
        """Write ``df`` as the next load of a loads table, counting rows while writing.

        The row count (and, with ``key``, the batch's largest key) are observed
        during the write itself, so no second pass reads the load back.  With
        ``key`` (by default the table's own) the largest key of the whole table
        is kept up to date from the batch alone, so no later step has to scan
        the table for it.
        """
        cur = self.table(name)
        key = key or cur.key
        if cur.layout != LOADS:
            raise ValueError(f"table {name!r} is not a loads table")
        v = cur.version + 1
        folder, path = self._new_folder(name, f"load_id={v}")
        obs = Observation(f"append_{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("rows")] + ([F.max(key).alias("hi")] if key else [])
        df.select([f.name for f in cur.schema.fields]).observe(obs, *metrics).write.parquet(path)
        stats = obs.get
        rows, batch_max = stats["rows"], stats.get("hi")
        max_key = cur.max_key
        if batch_max is not None:
            max_key = batch_max if max_key is None else max(max_key, batch_max)
        data = cur.data + ((folder,) if rows else ())
        return Staged(replace(cur, version=v, max_key=max_key, data=data), rows, batch_max)

    def stage_files(self, name: str, write) -> Staged:
        """Next load of a loads table from files that ``write(path)`` puts into its new folder itself."""
        cur = self.table(name)
        folder, path = self._new_folder(name, f"load_id={cur.version + 1}")
        write(path)
        return Staged(replace(cur, version=cur.version + 1, data=cur.data + (folder,)))

    @staticmethod
    def _bucket_of(entry: str) -> str | None:
        last = entry.rsplit("/", 1)[-1]
        return last.split("=", 1)[1] if "=" in last else None

    def read_buckets(self, name: str, buckets) -> DataFrame:
        """Only the rows of the given buckets of a bucketed snapshot table (latest version)."""
        cur = self.table(name)
        wanted = {str(b) for b in buckets}
        return self._read(cur.schema, [d for d in cur.data if self._bucket_of(d) in wanted])

    def stage_buckets(self, name: str, df: DataFrame, bucket: str, replaced) -> Staged:
        """Next version of a snapshot table that rewrites only some buckets.

        ``df`` holds the complete new rows of the buckets in ``replaced``,
        tagged by the string column ``bucket``; every other bucket keeps the
        folder of the current version.  A refresh therefore costs what it
        touches, not the size of the table.
        """
        cur = self.table(name)
        v = cur.version + 1
        folder, path = self._new_folder(name, f"v={v}")
        df.write.partitionBy(bucket).parquet(path)
        written = [f"{folder}/{n}" for n, is_dir in fs.list_dir(self.spark, path) if is_dir and "=" in n]
        done = {str(b) for b in replaced}
        kept = [d for d in cur.data if self._bucket_of(d) not in done]
        return Staged(replace(cur, version=v, data=tuple(kept + written)))

    def stage_compact(self, name: str, files: int | None = None) -> Staged:
        """Rewrite the current rows of a loads table as one folder, as its next version.

        Keeps the manifest and the file listing small for tables loaded many
        times; the rows, the marks and every earlier version stay as they were.
        ``files`` sets how many files the rewrite produces (default: as many
        as the read produces partitions).
        """
        cur = self.table(name)
        if cur.layout != LOADS:
            raise ValueError(f"table {name!r} is not a loads table")
        v = cur.version + 1
        folder, path = self._new_folder(name, f"load_id={v}")
        rows = self.read(name)
        (rows.repartition(files) if files else rows).write.parquet(path)
        return Staged(replace(cur, version=v, first_load=v, data=(folder,)))

    def stage_truncate(self, name: str) -> Staged:
        """The next version is empty; earlier versions stay readable."""
        cur = self.table(name)
        v = cur.version + 1
        if cur.layout == LOADS:
            return Staged(replace(cur, version=v, first_load=v + 1, max_key=None, data=()), 0)
        return self.stage_snapshot(name, self.spark.createDataFrame([], cur.schema))

    def read_staged(self, staged: Staged) -> DataFrame:
        """The rows that a staged version adds or writes anew."""
        before = set(self.table(staged.state.name).data)
        return self._read(staged.state.schema, [d for d in staged.state.data if d not in before])

    def read_load(self, name: str, load_id: int) -> DataFrame:
        """Only the rows of one committed load of a loads table."""
        cur = self.table(name)
        return self._read(cur.schema, [d for d in cur.data if f"/load_id={load_id}/" in f"/{d}"])

    def stage_split(self, accepted: str, rejected: str, df: DataFrame, ok: str, key: str | None = None
                    ) -> tuple[Staged, Staged]:
        """Write one batch once and give its halves to two tables.

        ``df`` carries a boolean column ``ok``; rows where it is true become the
        next load of ``accepted``, the others the next load of ``rejected``
        (each table keeps only its own columns; a snapshot table takes its half
        as its whole next version).  The batch is read and
        written a single time, partitioned by the flag, and the counts of both
        halves (and the accepted rows' largest ``key``) are observed during
        that write.
        """
        good, bad = self.table(accepted), self.table(rejected)
        key = key or good.key
        v_good, v_bad = good.version + 1, bad.version + 1
        folder, path = self._new_folder(accepted, f"load_id={v_good}")
        flag = F.col("_accepted")
        metrics = [F.sum(F.when(flag, 1).otherwise(0)).alias("good"),
                   F.sum(F.when(flag, 0).otherwise(1)).alias("bad")]
        if key:
            metrics.append(F.max(F.when(flag, F.col(key))).alias("hi"))
        columns = list(dict.fromkeys([f.name for f in good.schema.fields] + [f.name for f in bad.schema.fields]))
        obs = Observation(f"split_{uuid.uuid4().hex}")
        (df.select(*columns, F.col(ok).alias("_accepted")).observe(obs, *metrics)
         .write.partitionBy("_accepted").parquet(path))
        stats = obs.get
        n_good, n_bad, hi = int(stats["good"] or 0), int(stats["bad"] or 0), stats.get("hi")
        earlier = lambda t: t.data if t.layout == LOADS else ()
        good_data = earlier(good) + ((f"{folder}/_accepted=true",) if n_good else ())
        bad_data = earlier(bad) + ((f"{folder}/_accepted=false",) if n_bad else ())
        max_key = good.max_key
        if hi is not None:
            max_key = hi if max_key is None else max(max_key, hi)
        return (Staged(replace(good, version=v_good, max_key=max_key, data=good_data), n_good, hi),
                Staged(replace(bad, version=v_bad, data=bad_data), n_bad))
