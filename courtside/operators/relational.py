"""Table helpers that work on any DataFrame.

Thin where Spark already has the operation; each documents the semantics it
fixes (null handling, column order, which side decides which rows exist).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_join(
    detail: DataFrame, summary: DataFrame, keys: Sequence[str], spread: str, how: str = "inner", parts: int = 16
) -> DataFrame:
    """Joins ``detail`` to the few rows that ``summary`` has for each key, without one task for a whole key.

    The rows of a key are dealt over ``parts`` parts by their value of
    ``spread``, and ``summary`` is repeated for every part.
    """
    dealt = detail.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    repeated = summary.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")


def join_back(detail: DataFrame, summary: DataFrame, keys: Sequence[str], spread: str) -> DataFrame:
    """Attaches a per-group result to every detail row; groups without one are dropped.

    Rows of one group that differ in ``spread`` may be joined in different tasks.
    """
    return spread_join(detail, summary, keys, spread)


def left_join_all(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-joins every frame onto the first; the first frame decides which rows exist."""
    return reduce(lambda left, right: left.join(right, list(keys), "left"), frames)


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``, ascending, missing values left out."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(column)


def share_of_group(df: DataFrame, count: str, parent: Sequence[str], name: str = "share") -> DataFrame:
    """Each row's ``count`` over the total of its parent group (null when the total is 0)."""
    total = F.sum(count).over(Window.partitionBy(*parent))
    return df.withColumn(name, F.try_divide(F.col(count).cast("double"), total.cast("double")))


def with_group_aggregate(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Puts each group's aggregates on every row of the group (a whole-partition window).

    ``avg(x) OVER (PARTITION BY keys)`` sends every row of a key to one task.
    Here the aggregates combine map-side first and are joined back on the
    keys; a group holding a large share of the rows is then a skewed join
    partition, which adaptive execution splits across tasks.  The join is
    null-safe, so a null key forms its own group as it would in the window.
    """
    keys = list(keys)
    summary = df.groupBy(*keys).agg(*aggregates)
    renamed = summary.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *[c for c in summary.columns if c not in keys])
    on = [df[k].eqNullSafe(renamed[f"_g_{k}"]) for k in keys]
    return df.join(renamed, on, "inner").drop(*[f"_g_{k}" for k in keys])


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of each group in ``order``; plans as a group limit before the shuffle."""
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col("_rank") <= n).drop("_rank")


def stack_frames(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns, matched by name (not position)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_fill(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union of frames with different columns; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def unpivot_sides(df: DataFrame, keys: Sequence[str], columns: dict[str, int], value: str, label: str) -> DataFrame:
    """Turns side-paired columns into rows; ``columns`` maps each column to its side number.

    Null values are kept (``DataFrame.unpivot`` keeps them).
    """
    long = df.unpivot(list(keys), list(columns), label, value)
    mapping = F.create_map(*[x for col, side in columns.items() for x in (F.lit(col), F.lit(side))])
    return long.withColumn(label, mapping[F.col(label)])


def pivot_values(df: DataFrame, keys: Sequence[str], pivot: str, values: Sequence, value: str) -> DataFrame:
    """One column per listed value of ``pivot``; a value absent from the data gives a null column."""
    return df.groupBy(*keys).pivot(pivot, list(values)).agg(F.max(value))
