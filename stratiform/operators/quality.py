"""Source constraints as data-quality jobs.

Parquet tables enforce no keys, references or CHECK rules, so each rule is
evaluated as a DataFrame that counts (or lists) its violations.  Column-level
rules on one table (NOT NULL, widths, allowed values) are evaluated together
in a single aggregate pass; key rules use partially aggregated group counts;
references meet the parent keys in one
shuffle for all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.functions.text import too_long

REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("violations", T.LongType()),
])


def count_rules(df: DataFrame, table_name: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One pass over ``df`` counting the rows that meet each (rule, column, condition)."""
    sums = [F.sum(F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)).cast(T.LongType()).alias(f"_{i}")
            for i, (_, _, cond) in enumerate(rules)]
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(rule).alias("rule"),
                        F.lit(col).alias("column_name"), F.coalesce(F.col(f"_{i}"), F.lit(0)).alias("violations"))
               for i, (rule, col, _) in enumerate(rules)]
    return df.agg(*sums).select(F.inline(F.array(*entries)))


def not_null_rules(columns: list[str]) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in columns]


def length_rules(widths: list[tuple[str, int]]) -> list[tuple[str, str, Column]]:
    return [("length", c, too_long(c, w)) for c, w in widths]


def domain_rule(column: str, allowed: list) -> tuple[str, str, Column]:
    """Outside ``allowed``; NULL passes, as in a CHECK constraint."""
    return ("domain", column, F.col(column).isNotNull() & ~F.col(column).isin(allowed))


def check_not_null(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """NULL counts of every required column, zero counts included."""
    parts = [count_rules(tables[t], t, not_null_rules(cols)) for t, cols in required.items()]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "violations")


def check_length(tables: dict[str, DataFrame], widths: list[tuple[str, str, int]]) -> DataFrame:
    """Values longer than their declared width (trailing spaces ignored), per column."""
    by_table: dict[str, list] = {}
    for t, c, w in widths:
        by_table.setdefault(t, []).append((c, w))
    parts = []
    for t, cws in by_table.items():
        counted = count_rules(tables[t], t, length_rules(cws))
        width_of = F.create_map(*[x for c, w in cws for x in (F.lit(c), F.lit(w))])
        parts.append(counted.select("table_name", "column_name", width_of[F.col("column_name")].alias("width"),
                                    "violations"))
    return reduce(DataFrame.unionByName, parts)


def check_domain(df: DataFrame, column: str, allowed: list) -> DataFrame:
    """Rows whose ``column`` is set but not an allowed value."""
    return df.where(domain_rule(column, allowed)[2])


def key_repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """(repeated_keys, surplus_rows) of a key; values with a NULL part are skipped."""
    complete = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counts = complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counts.agg(F.count(F.lit(1)).alias("repeated_keys"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast(T.LongType()).alias("surplus_rows"))


def check_unique(tables: dict[str, DataFrame], keys: list[tuple[str, list[str]]]) -> DataFrame:
    """Repeated primary and unique keys, one row per declared key."""
    parts = [key_repeats(tables[t], ks).select(F.lit(t).alias("table_name"), F.lit(",".join(ks)).alias("key_columns"),
                                               "repeated_keys", "surplus_rows") for t, ks in keys]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_key(tables: dict[str, DataFrame], references: list[tuple[str, str, str, str]]) -> DataFrame:
    """Orphan rows and distinct orphan values per reference, zero counts included; a NULL refers to nothing.

    All references are checked together: every table is read once, and the
    child and parent keys meet in one shuffle, as counts per key.  A key held by very many rows is one count per task.
    """
    tagged = []
    for name in dict.fromkeys(t for child, _, parent, _ in references for t in (child, parent)):
        held = {(p, c): None for _, _, p, c in references if p == name}
        keys = [(F.lit(None).cast("int"), f"{p}.{c}", c) for p, c in held]
        keys += [(F.lit(i), f"{p}.{pc}", c) for i, (child, c, p, pc) in enumerate(references) if child == name]
        entries = [F.struct(ref.alias("reference"), F.lit(target).alias("target"), F.col(c).cast("string").alias("key")) for ref, target, c in keys]
        tagged.append(tables[name].select(F.inline(F.array(*entries))))
    counts = [F.count_if(F.col("reference") == i).alias(f"_{i}") for i in range(len(references))]
    met = (reduce(DataFrame.unionByName, tagged).where(F.col("key").isNotNull()).groupBy("target", "key")
           .agg(F.max(F.col("reference").isNull()).alias("_known"), *counts).where(~F.col("_known")))
    totals = met.agg(*[x for i in range(len(references)) for x in (F.coalesce(F.sum(f"_{i}"), F.lit(0)).alias(f"rows_{i}"),
                                                                    F.count_if(F.col(f"_{i}") > 0).alias(f"keys_{i}"))])
    found = [F.struct(F.lit(child).alias("child_table"), F.lit(c).alias("child_column"), F.lit(parent).alias("parent_table"),
                      F.col(f"rows_{i}").alias("orphan_rows"), F.col(f"keys_{i}").alias("orphan_keys"))
             for i, (child, c, parent, _) in enumerate(references)]
    return totals.select(F.inline(F.array(*found)))


def constraint_report(tables: dict[str, DataFrame], required: dict[str, list[str]], keys: list,
                      references: list, domains: list[tuple[str, str, list]], widths: list) -> DataFrame:
    """All constraint violations as (table_name, rule, column_name, violations), zero counts included.

    Each table is scanned once for its NOT NULL, allowed-value and width rules.
    """
    per_table: dict[str, list] = {}
    for t, cols in required.items():
        per_table.setdefault(t, []).extend(not_null_rules(cols))
    for t, c, allowed in domains:
        per_table.setdefault(t, []).append(domain_rule(c, allowed))
    for t, c, w in widths:
        per_table.setdefault(t, []).extend(length_rules([(c, w)]))
    parts = [count_rules(tables[t], t, rules) for t, rules in per_table.items()]
    uniq = check_unique(tables, keys).select("table_name", F.lit("unique").alias("rule"),
                                             F.col("key_columns").alias("column_name"),
                                             F.col("surplus_rows").alias("violations"))
    refs = check_foreign_key(tables, references).select(
        F.col("child_table").alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.col("child_column").alias("column_name"), F.col("orphan_rows").alias("violations"))
    return reduce(DataFrame.unionByName, parts + [uniq, refs])


class ConstraintViolation(ValueError):
    """Raised by :func:`require_clean` when a report has violations."""


def require_clean(report: DataFrame) -> None:
    """Fail when any count of a constraint report is above zero (the load gate)."""
    bad = report.where(F.col("violations") > 0).limit(10).collect()
    if bad:
        raise ConstraintViolation("; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad))


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules a row fails, in the order given."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(flags, lambda x: x.isNotNull())
