"""Row-level changes expressed as DataFrame rewrites: upsert, update, schema-merging overwrite, cascades.

They compute the new contents of a table; writing that as a new version is
the caller's job (see ``stratiform.sinks.workspace``), so a user whose table
format supports row-level operations can apply the same logic natively.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class AmbiguousMergeError(ValueError):
    """A target row matched more than one source row."""


def ambiguous_matches(target: DataFrame, source: DataFrame, on: list[str]) -> DataFrame:
    """Source key values held by several source rows that also occur in the target.

    Source keys are counted with map-side partial aggregation first, so a
    hot key costs one row per task before the shuffle.
    """
    repeated = source.groupBy(*on).count().where(F.col("count") > 1)
    return repeated.join(target.select(*on), on, "left_semi")


def check_unambiguous(target: DataFrame, source: DataFrame, on: list[str]) -> None:
    """Raise :class:`AmbiguousMergeError` before a merge when a target key has several source rows."""
    bad = ambiguous_matches(target, source, on).limit(5).collect()
    if bad:
        raise AmbiguousMergeError(f"{len(bad)}+ target keys match several source rows, e.g. {bad[0].asDict()}")


AMBIGUOUS_MARK = "AMBIGUOUS_MERGE: a target row matches several source rows"


@contextmanager
def ambiguity_as_error():
    """Turn the in-job ambiguity failure of :func:`merge_upsert` into :class:`AmbiguousMergeError`."""
    try:
        yield
    except AmbiguousMergeError:
        raise
    except Exception as exc:
        if AMBIGUOUS_MARK in str(exc):
            raise AmbiguousMergeError(AMBIGUOUS_MARK) from None
        raise


def merge_upsert(target: DataFrame, source: DataFrame, on: list[str], update: dict[str, str],
                 insert: dict[str, str], check: bool = False) -> DataFrame:
    """Upsert ``source`` into ``target`` and return the merged rows.

    Keys compare with ``=`` so NULL keys never match.  A target row matched by
    exactly one source row takes ``update`` (target column -> source column),
    NULLs included; unmatched target rows stay; unmatched source rows are all
    inserted through ``insert``, repeats included; repeated target rows are
    each updated.

    Plan: the source is aggregated per key (row count plus one row, combined
    map-side) and left-outer-joined to the target; the raw source is
    left-anti-joined to the target for the inserts.  Target rows without a
    complete key match nothing and skip the join, where they would all meet in
    one task.
    A target row whose key has several source rows fails the job that
    computes the result (``raise_error``), so nothing built from it can be
    committed; wrap the action in :func:`ambiguity_as_error`.  With
    ``check=True`` the ambiguity is tested up front by a separate job instead.
    """
    if check:
        check_unambiguous(target, source, on)
    tcols = target.columns
    loose = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in on])
    t = target.where(~loose).select(*[F.col(c).alias(f"t_{c}") for c in tcols])
    one = (source.groupBy(*on)
           .agg(F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*source.columns)).alias("_r"))
           .select(*[F.col(k).alias(f"s_{k}") for k in on], "_n", "_r"))
    cond = reduce(lambda a, b: a & b, [F.col(f"t_{k}") == F.col(f"s_{k}") for k in on])

    def pick(c: str) -> Column:
        new = F.col(f"_r.{update[c]}") if c in update else F.col(f"t_{c}")
        return (F.when(F.col("_n").isNull(), F.col(f"t_{c}")).when(F.col("_n") == 1, new)
                .otherwise(F.raise_error(F.lit(AMBIGUOUS_MARK))).cast(target.schema[c].dataType))
    kept = t.join(one, cond, "left_outer").select(*[pick(c).alias(c) for c in tcols])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns])
    tkeys = target.where(~loose).select(*[F.col(k).alias(f"t_{k}") for k in on])
    added = s.join(tkeys, cond, "left_anti").select(*[
        (F.col(f"s_{insert[c]}") if c in insert else F.lit(None)).cast(target.schema[c].dataType).alias(c)
        for c in tcols])
    return kept.unionByName(added).unionByName(target.where(loose))


def merge_all(target: DataFrame, source: DataFrame, on: list[str], check: bool = False) -> DataFrame:
    """:func:`merge_upsert` with every target column mapped to the same-named source column."""
    both = {c: c for c in target.columns if c in source.columns}
    return merge_upsert(target, source, on, both, both, check)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows meeting ``condition`` take ``assignments``; every other row is kept as it is."""
    cond = F.coalesce(condition, F.lit(False))
    return df.select(*[(F.when(cond, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType)
                        if c in assignments else F.col(c)).alias(c) for c in df.columns])


def evolve_schema(old: T.StructType, new: T.StructType) -> T.StructType:
    """Old columns in their order, then the new ones; a type conflict is an error."""
    fields = list(old.fields)
    names = {f.name: f for f in old.fields}
    for f in new.fields:
        if f.name in names:
            if names[f.name].dataType != f.dataType:
                raise TypeError(f"column {f.name}: {names[f.name].dataType.simpleString()} "
                                f"cannot become {f.dataType.simpleString()}")
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def overwrite_evolve(old_schema: T.StructType, new_rows: DataFrame) -> DataFrame:
    """The new rows laid out in the merged schema; old-only columns are NULL."""
    merged = evolve_schema(old_schema, new_rows.schema)
    return new_rows.select(*[(F.col(f.name) if f.name in new_rows.columns else F.lit(None))
                             .cast(f.dataType).alias(f.name) for f in merged.fields])


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Concatenate by column position, keeping duplicates."""
    return reduce(lambda a, b: a.union(b), dfs)


def without_keys(df: DataFrame, col: str, keys) -> DataFrame:
    """Rows whose ``col`` is not among ``keys`` (a list or a one-column DataFrame); NULL is never listed."""
    if isinstance(keys, DataFrame):
        k = keys.select(F.col(keys.columns[0]).alias("_key")).where(F.col("_key").isNotNull())
        return df.join(k, df[col] == F.col("_key"), "left_anti")
    wanted = [v for v in keys if v is not None]
    if not wanted:
        return df
    return df.where(~F.coalesce(F.col(col).isin(wanted), F.lit(False)))


def cascade_delete(tables: dict[str, DataFrame], parents: dict[str, tuple[str, object]],
                   references: list[tuple[str, str, str]]) -> dict[str, DataFrame]:
    """Remove listed parent rows and every child row that refers to them.

    ``parents`` maps a parent table to (key column, deleted keys);
    ``references`` lists (child table, child column, parent table).
    """
    out = dict(tables)
    for parent, (col, keys) in parents.items():
        out[parent] = without_keys(out[parent], col, keys)
    for child, col, parent in references:
        if parent in parents:
            out[child] = without_keys(out[child], col, parents[parent][1])
    return out
