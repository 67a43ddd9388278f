"""The declared rules of the star tables, applied to rows: types, lengths, nulls, keys and references.

Rules are read from the table specs. Each table's values and references are checked in one pass over
its columns; only keys need a count of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions import rtrim
from wardstar.model import STAR_TABLES, StarTable


def conform(rows: DataFrame, table: StarTable) -> DataFrame:
    """A builder's rows with the published names and types; text loses trailing spaces, and a value that
    doesn't fit its type becomes null."""
    kinds = dict(rows.dtypes)
    return rows.select(*[
        (rtrim(c.source) if c.type == "string" else F.col(c.source) if kinds[c.source] == c.type
         else F.col(c.source).try_cast(c.type)).alias(c.name) for c in table.columns])


def value_faults(table: StarTable) -> dict[tuple[str, str], Column]:
    """(rule, column) and whether a row breaks it, for nulls and lengths."""
    faults = {("not_null", c.name): F.col(c.name).isNull() for c in table.columns if not c.nullable}
    for c in table.columns:
        if c.length:
            faults["length", c.name] = F.coalesce(F.char_length(c.name) > c.length, F.lit(False))
    return faults


def with_orphans(rows: DataFrame, table: StarTable, parents: dict[str, DataFrame]) -> tuple[DataFrame, dict[tuple[str, str], Column]]:
    """The rows joined to their parents' keys, and (rule, column) with whether the reference has no parent.

    A null reference passes. Spark broadcasts the keys of a small parent and shuffles those of a large one.
    """
    faults = {}
    for number, (column, parent) in enumerate(table.parents.items()):
        key, found = STAR_TABLES[parent].key[0], f"_found_{number}"
        keys = parents[parent].select(F.col(key).alias(f"_key_{number}")).filter(F.col(f"_key_{number}").isNotNull()).distinct()
        rows = rows.join(keys.withColumn(found, F.lit(True)), F.col(column) == F.col(f"_key_{number}"), "left")
        faults["foreign_key", column] = F.col(column).isNotNull() & F.col(found).isNull()
    return rows, faults


def repeated_keys(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Keys that more than one row has, with the number of these rows. Keys with a null don't repeat."""
    whole = rows.select(*key).dropna()
    return whole.groupBy(*key).agg(F.count("*").alias("copies")).filter("copies > 1")


def rejected_rows(rows: DataFrame, table: StarTable, parents: dict[str, DataFrame]) -> DataFrame:
    """The key of each row that breaks a rule, with its reasons (``rule:column``). All copies of a key are rejected."""
    checked, faults = with_orphans(rows, table, parents)
    faults = value_faults(table) | faults
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(f"{rule}:{column}")) for (rule, column), fault in faults.items()]))
    own = checked.select(*table.key, reasons.alias("reasons")).filter(F.size("reasons") > 0)
    for key in dict.fromkeys([table.key, *[(c,) for c in table.unique]]):
        rule = F.array(F.lit(("primary_key:" if key == table.key else "unique:") + ",".join(key)))
        repeated = repeated_keys(rows, key).drop("copies")
        if key != table.key:
            repeated = rows.join(repeated, list(key), "left_semi").select(*table.key)
        own = own.unionByName(repeated.withColumn("reasons", rule))
    return own


def accepted_rows(rows: DataFrame, table: StarTable, rejected: DataFrame) -> DataFrame:
    """The rows whose key isn't among the rejected ones."""
    return rows.dropna(subset=list(table.key)).join(rejected.select(*table.key).distinct(), list(table.key), "left_anti").select(
        *rows.columns)


def audit(rows: DataFrame, table: StarTable, parents: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, column_name, rows_checked, violations) for every rule the table declares."""
    checked, faults = with_orphans(rows, table, parents)
    faults = value_faults(table) | faults
    names = [f"c{i}" for i in range(len(faults))]
    counted = checked.agg(F.count("*").alias("rows_checked"),
                          *[F.count_if(fault).alias(name) for name, fault in zip(names, faults.values())])
    found = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(name).alias("violations"))
        for name, (rule, column) in zip(names, faults)])).alias("found")
    out = counted.select("rows_checked", found).select("found.rule", "found.column_name", "rows_checked", "found.violations")
    for rule, key in [("primary_key", table.key), *[("unique", (c,)) for c in table.unique]]:
        copies = repeated_keys(rows, key).agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("violations"))
        # two tables of one row each
        out = out.unionByName(copies.join(counted.select("rows_checked"), how="cross").select(
            F.lit(rule).alias("rule"), F.lit(",".join(key)).alias("column_name"), "rows_checked", "violations"))
    return out.select(F.lit(table.name).alias("table_name"), "rule", "column_name", "rows_checked", "violations")


def changes(before: DataFrame, after: DataFrame, table: StarTable) -> DataFrame:
    """(key..., old, new, change) for every row that differs between two states of a table, matched on its key.
    ``old`` and ``new`` are the rows as structs, null where the state has none."""
    columns = [c.name for c in table.columns]
    old = before.select(*table.key, F.struct(*columns).alias("old"))
    new = after.select(*table.key, F.struct(*columns).alias("new"))
    return old.join(new, list(table.key), "full").filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "change", F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated"))
