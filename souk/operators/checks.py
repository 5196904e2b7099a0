"""Column checks: uniqueness and not-null, and both on every entity's declared key.

A check returns its failing rows (empty means it passes), so the same DataFrame serves as
test result and as the list to investigate. Counting uses partial aggregation, so a value
repeated on a third of all rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.schemas import EntitySpec


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """(*columns, n): value combinations, all non-null, that occur on more than one row."""
    present = df.dropna(subset=list(columns))
    counted = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is null, with all their columns."""
    return df.where(F.col(column).isNull())


def key_check_summary(df: DataFrame, table_name: str, key: tuple[str, ...]) -> DataFrame:
    """Two rows for one table: failures of the 'unique' and 'not_null' checks on its key.

    One aggregation by key serves both: groups with a null part count toward not_null,
    complete keys seen more than once toward unique.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select(
        any_null.alias("has_null"), "n")
    totals = groups.agg(
        F.coalesce(F.sum(F.when(~F.col("has_null") & (F.col("n") > 1), 1)), F.lit(0))
        .cast("long").alias("unique"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0))
        .cast("long").alias("not_null"))
    stacked = totals.select(F.explode(F.array(
        F.struct(F.lit("unique").alias("check_name"), F.col("unique").alias("failures")),
        F.struct(F.lit("not_null").alias("check_name"), F.col("not_null").alias("failures")),
    )).alias("c"))
    return stacked.select(F.lit(table_name).alias("table_name"), "c.check_name", "c.failures",
                          (F.col("c.failures") == 0).alias("passed"))


def entity_key_checks(tables: dict[str, DataFrame], specs: list[EntitySpec]) -> DataFrame:
    """(table_name, check_name, failures, passed) for the key of every given entity."""
    parts = [key_check_summary(tables[s.stored], s.stored, s.key) for s in specs]
    return reduce(DataFrame.unionByName, parts)


def check_link(df: DataFrame, table_name: str, column: str, other: DataFrame, key: str) -> DataFrame:
    """One row that counts the rows of `df` whose `column` is not null and not in `other`'s `key`.

    Rows are counted per value before the join, so a value on many rows moves once per task.
    """
    used = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    lost = used.join(other.select(F.col(key).alias("value")), "value", "left_anti")
    return lost.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), F.lit("link").alias("check_name"),
        "failures", (F.col("failures") == 0).alias("passed"))


# Reference SQL (DuckDB) for the two instances the entry points run.
CHECK_UNIQUE_REVIEW_ID_SQL = """
SELECT review_id, CAST(COUNT(*) AS BIGINT) AS n FROM order_reviews
WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_CATEGORY_SQL = """
SELECT * FROM products WHERE product_category_name IS NULL
"""


def entity_key_checks_sql(specs: list[EntitySpec]) -> str:
    """Reference SQL (DuckDB) for `entity_key_checks`, one pair of counts per table."""
    parts = []
    for s in specs:
        complete = " AND ".join(f"{c} IS NOT NULL" for c in s.key)
        incomplete = " OR ".join(f"{c} IS NULL" for c in s.key)
        keys = ", ".join(s.key)
        parts.append(f"""
SELECT '{s.stored}' AS table_name, 'unique' AS check_name,
       CAST((SELECT COUNT(*) FROM (SELECT {keys} FROM {s.stored} WHERE {complete}
             GROUP BY {keys} HAVING COUNT(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT '{s.stored}', 'not_null',
       CAST((SELECT COUNT(*) FROM {s.stored} WHERE {incomplete}) AS BIGINT)""")
    body = "\nUNION ALL".join(parts)
    return f"SELECT table_name, check_name, failures, failures = 0 AS passed FROM ({body})"
