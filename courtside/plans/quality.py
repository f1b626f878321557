"""Data-quality jobs over the raw point log: versions, conflicts, coverage and rule checks."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.ids import draw_digit
from courtside.operators.relational import spread_join
from courtside.plans.matches import is_played_point, set_counts, unique_matches
from courtside.schema import FLAG_COLUMNS, POINT_COLUMNS, SERVE_WIDTH_CODES

POINT_KEY = ["match_id", "PointNumber"]


def version_order(columns: Sequence[str] = POINT_COLUMNS) -> list[Column]:
    """Newest version of a point first: latest ``ingested_at``, then latest ``recorded_at``.

    Rows tied on both times but differing in ``columns`` are ordered by those
    columns in schema order, so the pick never depends on row order and a
    recomputed partition picks the same version.
    """
    rest = [c for c in POINT_COLUMNS if c in columns and c not in (*POINT_KEY, "ingested_at", "recorded_at")]
    return [F.col("ingested_at").desc(), F.col("recorded_at").desc(), *[F.col(c).asc_nulls_last() for c in rest]]


def points_current(points: DataFrame, columns: Sequence[str] = POINT_COLUMNS) -> DataFrame:
    """The current version of every logged point.

    Per (match_id, PointNumber) the first row in :func:`version_order` wins:
    the latest ``ingested_at``, then the latest ``recorded_at``; re-sent copies
    and corrections collapse.
    Rows without a point number are dropped.  The result has ``columns``, and
    only they, the key and both times are read and shuffled.  The window is partitioned by the
    full point key, so no group is larger than the versions of one point, and
    the ``row_number() = 1`` filter plans as a group limit.
    """
    latest = Window.partitionBy(*POINT_KEY).orderBy(*version_order(columns))
    return (
        points.filter(F.col("PointNumber").isNotNull())
        .withColumn("_version", F.row_number().over(latest))
        .filter(F.col("_version") == 1)
        .select(*columns)
    )


def current_played_points(points: DataFrame, matches: DataFrame, *columns: str) -> DataFrame:
    """Current point versions of known matches, without any marker row (``0X``, ``0Y``, ``0``).

    Each row has the point's key and ``columns``, the ones that the caller reads.
    """
    known = unique_matches(matches.select("match_id"))
    current = points_current(points.filter(is_played_point()), [*POINT_KEY, *columns])
    return spread_join(current, known, ["match_id"], "PointNumber", "left_semi")


def point_number_conflicts(points: DataFrame) -> DataFrame:
    """Point keys logged for more than one different point.

    Rows that differ only in ``ingested_at``, ``PointWinner`` or ``Speed_MPH``
    are versions of one point.  The first aggregation collapses such versions
    (its key spreads even a huge match over many tasks); the second counts the
    distinct points left per key.
    """
    identity = [c for c in POINT_COLUMNS if c not in ("ingested_at", "PointWinner", "Speed_MPH")]
    per_point = points.filter(F.col("PointNumber").isNotNull()).groupBy(*identity).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_point.groupBy(*POINT_KEY)
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
        .filter(F.col("versions") > 1)
    )


def lag_micros() -> Column:
    """Delivery delay of a point row in microseconds."""
    return micros_between(F.col("recorded_at"), F.col("ingested_at"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; works on time-zone-free timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_seconds(micros: Column) -> Column:
    """Microseconds to whole seconds, truncated toward zero."""
    return (micros.cast("long") / F.lit(1_000_000)).cast("long")


def late_points(points: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per match: point rows delivered more than ``limit_seconds`` late, and the worst delay."""
    lag = lag_micros()
    return (
        points.groupBy("match_id")
        .agg(
            F.count_if(lag > F.lit(limit_seconds * 1_000_000)).alias("late_rows"),
            F.count(F.lit(1)).alias("total_rows"),
            F.max(lag).alias("_max_lag"),
        )
        .filter(F.col("late_rows") > 0)
        .select("match_id", "late_rows", "total_rows", whole_seconds(F.col("_max_lag")).alias("max_delay_seconds"))
    )


def match_coverage(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches with points but no record (``no_record``) and records without points (``no_points``).

    Points are counted per match before the join, so the join is at match grain.
    """
    logged = points.groupBy("match_id").agg(F.count(F.lit(1)).alias("points"))
    records = unique_matches(matches.select("match_id", "status")).withColumn("_record", F.lit(True))
    joined = logged.join(records, "match_id", "full_outer")
    return joined.filter(F.col("_record").isNull() | F.col("points").isNull()).select(
        "match_id",
        F.when(F.col("_record").isNull(), F.lit("no_record")).otherwise(F.lit("no_points")).alias("issue"),
        F.coalesce(F.col("points"), F.lit(0).cast("long")).alias("points"),
        F.col("status"),
    )


def retirement_check(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches whose recorded status disagrees with the sets in the point log.

    A men's-draw match (draw digit 1) is finished at three sets, others at two.
    """
    sets = set_counts(points.select("match_id", "SetWinner")).withColumn("_logged", F.lit(True))
    records = unique_matches(matches.select("match_id", "status"))
    joined = records.join(sets, "match_id", "left")
    p1 = F.coalesce(F.col("sets_p1"), F.lit(0).cast("long"))
    p2 = F.coalesce(F.col("sets_p2"), F.lit(0).cast("long"))
    need = F.when(draw_digit("match_id") == "1", F.lit(3)).otherwise(F.lit(2))
    finished = F.greatest(p1, p2) >= need
    issue = (
        F.when(F.col("_logged").isNull(), F.lit("no_points"))
        .when((F.col("status") == "complete") & ~finished, F.lit("unfinished_complete"))
        .when(F.col("status").isin("retired", "walkover") & finished, F.lit("finished_retired"))
    )
    return (
        joined.select("match_id", "status", p1.alias("sets_p1"), p2.alias("sets_p2"), issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


VALIDATION_RULES = (
    "no_match",
    "null_point_number",
    "bad_code",
    "bad_flag",
    "negative_measure",
    "bad_width",
    "won_exceeds_played",
)


def _rule_checks(known: Column) -> dict[str, Column]:
    def outside(col: str, allowed) -> Column:
        return F.col(col).isNull() | ~F.col(col).isin(*allowed)

    def any_of(conds) -> Column:
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    return {
        "no_match": ~known,
        "null_point_number": F.col("PointNumber").isNull(),
        "bad_code": any_of(outside(c, (0, 1, 2)) for c in ("PointServer", "PointWinner", "ServeNumber", "SetWinner")),
        "bad_flag": any_of(outside(c, (0, 1)) for c in FLAG_COLUMNS),
        "negative_measure": any_of(
            F.col(c) < 0 for c in ("Speed_MPH", "RallyCount", "P1DistanceRun", "P2DistanceRun")
        ),
        "bad_width": F.col("ServeWidth").isNotNull() & ~F.col("ServeWidth").isin(*SERVE_WIDTH_CODES),
        "won_exceeds_played": any_of(
            (F.col(f"P{s}{won}") == 1) & (F.col(f"P{s}{played}") == 0)
            for s in (1, 2)
            for won, played in (("NetPointWon", "NetPoint"), ("BreakPointWon", "BreakPoint"))
        ),
    }


def flag_point_rules(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Every point row with ``failed_rules``: the names of the domain rules it breaks."""
    known_ids = unique_matches(matches.select("match_id")).withColumn("_known", F.lit(True))
    joined = points.join(known_ids, "match_id", "left")
    checks = _rule_checks(F.coalesce(F.col("_known"), F.lit(False)))
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return joined.select(*POINT_COLUMNS, failed.alias("failed_rules"))


def rule_report(spark: SparkSession, flagged: DataFrame) -> DataFrame:
    """Rows failing each rule; every rule is listed, with 0 when nothing fails."""
    counts = (
        flagged.select(F.explode("failed_rules").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("failing"))
    )
    rules = spark.createDataFrame([(r,) for r in VALIDATION_RULES], "rule string")
    return rules.join(counts, "rule", "left").select(
        "rule", F.coalesce(F.col("failing"), F.lit(0).cast("long")).alias("failing")
    )


def validate_points(spark: SparkSession, points: DataFrame, matches: DataFrame, out_dir: str) -> DataFrame:
    """Checks every point row against the domain rules in one pass.

    Rows breaking no rule are written unchanged to the ``status=passed``
    partition of ``out_dir/checked``; the others, with the names of the rules
    they break, to its ``status=quarantine`` partition.
    The per-rule report is then computed from the small rule-name column of the
    written tables instead of re-reading the input.
    """
    flagged = flag_point_rules(points, matches).withColumn(
        "status", F.when(F.size("failed_rules") == 0, F.lit("passed")).otherwise(F.lit("quarantine"))
    )
    staged = os.path.join(out_dir, "checked")
    flagged.write.mode("overwrite").partitionBy("status").parquet(staged)
    written = spark.read.parquet(staged)
    return rule_report(spark, written.filter(F.col("status") == "quarantine"))
