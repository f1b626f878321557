"""The individual steps of the player-match pipeline, each runnable on its own.

Every function takes a session and a data folder and runs one relational step
(a projection, a join, an aggregate, a window, a reshape or a scalar rule) the
way the full pipeline uses it, over the whole tables.  They document the
semantics each step fixes and let a team inspect any stage in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions import nulls
from courtside.functions.ids import draw_digit, id_season
from courtside.operators import relational
from courtside.plans import matches as match_plans
from courtside.plans import metrics
from courtside.schema import (
    FIRST_DIRECTION_COLUMNS,
    METRIC_POINT_COLUMNS,
    RALLY_COLUMNS,
    SECOND_DIRECTION_COLUMNS,
    SERVE_WIDTH_CODES,
    SERVE_WIDTHS,
)
from courtside.sources import tables
from courtside.storage import ensure_checkpoint_dir


def _pm(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.points(spark, data_dir), tables.matches(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    points, matches = _pm(spark, data_dir)
    known = match_plans.unique_matches(matches.select("match_id"))
    return relational.spread_join(points.filter(match_plans.is_clean_point()), known, ["match_id"], "PointNumber", "left_semi")


# Projections, filters and predicates


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 point columns the metrics read; the scan reads only these."""
    return tables.points(spark, data_dir).select(*METRIC_POINT_COLUMNS)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-match table without its two name columns."""
    return metrics.player_match_stats(*_pm(spark, data_dir)).drop("wonby", "player")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-serve-number mean speeds renamed to first- and second-serve columns."""
    return serve_speed_by_number(spark, data_dir).withColumnsRenamed(
        {"1": "avg_first_serve_speed", "2": "avg_second_serve_speed"}
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows with derived ``season``, ``draw`` and measured-speed columns."""
    return tables.points(spark, data_dir).select("match_id", "PointNumber", "Speed_MPH").withColumns(
        {
            "season": id_season("match_id"),
            "draw": draw_digit("match_id"),
            "speed": nulls.null_if("Speed_MPH", 0.0),
        }
    )


def conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match and set-winner code, the sum of the codes, halved on the player-2 rows only.

    Summing the code 2 counts each player-2 set twice; halving only those rows
    turns both sums into set counts.
    """
    sums = tables.points(spark, data_dir).groupBy("match_id", "SetWinner").agg(F.sum("SetWinner").alias("n"))
    return sums.withColumn("n", F.when(F.col("SetWinner") == 2, F.col("n") / 2).otherwise(F.col("n").cast("double")))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned points won with a backhand winner (a null shot type matches nothing)."""
    return _clean(spark, data_dir).filter(F.col("WinnerShotType") == "B")


def filter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aces per match and server, keeping only real servers (a filter after aggregation)."""
    per_server = _clean(spark, data_dir).groupBy("match_id", "PointServer").agg(
        nulls.strict_sum("P1Ace").alias("p1"), nulls.strict_sum("P2Ace").alias("p2")
    )
    return per_server.filter(F.col("PointServer") != 0).select(
        "match_id", "PointServer", (F.col("p1") + F.col("p2")).alias("aces")
    )


# Joins


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point row of a match with a matches row, with the player names; others vanish."""
    points, matches = _pm(spark, data_dir)
    names = match_plans.unique_matches(matches.select("match_id", "player1", "player2"))
    return relational.spread_join(points, names, ["match_id"], "PointNumber")


def composite_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-serve share from two aggregates joined on (match_id, PointServer)."""
    clean = _clean(spark, data_dir)
    total = clean.groupBy("match_id", "PointServer").agg(F.count_distinct("PointNumber").alias("total"))
    first = (
        clean.filter(F.col("ServeNumber") == 1)
        .groupBy("match_id", "PointServer")
        .agg(F.count_distinct("PointNumber").alias("serve"))
    )
    joined = total.join(first, ["match_id", "PointServer"], "inner")
    return joined.withColumn("first_serve_perc", nulls.ratio(F.col("serve"), F.col("total")))


def join_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point row with its match's winner; matches without a completed set drop out."""
    points, matches = _pm(spark, data_dir)
    winners = match_plans.match_winner(points, matches).select("match_id", "MatchWinner", "wonby")
    return relational.join_back(points, winners, ["match_id"], spread="PointNumber")


#: The metrics of each table that the fold joins; the first table decides the rows.
METRIC_TABLES = (
    ["avg_first_serve_speed", "avg_second_serve_speed"],
    ["aces"],
    ["dfs"],
    ["unforced_errors"],
    ["net_perc"],
    ["bp_perc"],
    ["first_serve_perc"],
    ["first_serve_won_perc"],
    ["second_serve_won_perc"],
    ["winners"],
    ["winners_bh"],
    ["winners_fh"],
    ["avg_dist_run"],
    RALLY_COLUMNS,
    FIRST_DIRECTION_COLUMNS,
    SECOND_DIRECTION_COLUMNS,
    ["perc_ctl"],
    ["perc_deep"],
)


def left_join_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 18 metric tables left-joined in turn onto the serve-speed rows, which decide the rows.

    The tables are cut from one aggregation, stored once in the checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    keys = ["match_id", "PointServer"]
    sides = metrics.side_metrics(*_pm(spark, data_dir), [name for names in METRIC_TABLES for name in names]).checkpoint()
    return relational.left_join_all([sides.select(*keys, *names) for names in METRIC_TABLES], keys)


# Aggregations


def strict_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unforced errors per match and side; one missing flag makes the total unknown."""
    clean = _clean(spark, data_dir)
    return clean.groupBy("match_id").agg(
        nulls.strict_sum("P1UnfErr").alias("p1_unforced"), nulls.strict_sum("P2UnfErr").alias("p2_unforced")
    )


def mean_skip_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measured distance per player per match; unmeasured (0) and missing values are skipped."""
    clean = _clean(spark, data_dir)
    return clean.groupBy("match_id").agg(
        F.avg(nulls.null_if("P1DistanceRun", 0.0)).alias("p1_avg_dist"),
        F.avg(nulls.null_if("P2DistanceRun", 0.0)).alias("p2_avg_dist"),
    )


def strict_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rally length per match and server; one missing rally count makes it unknown."""
    clean = _clean(spark, data_dir)
    return clean.groupBy("match_id", "PointServer").agg(nulls.strict_mean("RallyCount").alias("avg_rally"))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct point numbers per match, server and serve number."""
    clean = _clean(spark, data_dir)
    return clean.groupBy("match_id", "PointServer", "ServeNumber").agg(
        F.count_distinct("PointNumber").alias("points")
    )


def max_skip_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-serve direction shares collapsed to one row per match and server (largest non-null value)."""
    shares = serve_width_shares(spark, data_dir).filter(F.col("ServeNumber") == 1)
    return shares.groupBy("match_id", "PointServer").agg(
        *[F.max(F.when(F.col("ServeWidth") == code, F.col("share"))).alias(code) for code in SERVE_WIDTH_CODES]
    )


def string_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two player names of each match recovered from its joined point rows.

    A name is the largest one seen, and unknown if any joined row lacks it.
    """
    joined = inner_join(spark, data_dir)
    return joined.groupBy("match_id").agg(
        *[
            F.when(F.count_if(F.col(c).isNull()) == 0, F.max(c)).alias(c)
            for c in ("player1", "player2")
        ]
    )


def ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net points won over net points played per match and player."""
    clean = _clean(spark, data_dir)
    return clean.groupBy("match_id").agg(
        *[
            nulls.ratio(nulls.strict_sum(f"P{s}NetPointWon"), nulls.strict_sum(f"P{s}NetPoint")).alias(f"p{s}_net_perc")
            for s in (1, 2)
        ]
    )


def distinct_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct first-serve points over distinct service points, both counted in one pass."""
    return metrics.side_metrics(*_pm(spark, data_dir), ["first_serve_perc", "first_serve_won_perc"])


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows with exact copies removed.

    Copies are few, so rows are shuffled by their point before any are compared;
    looking for copies within each task first would only fill its memory and spill.
    """
    return tables.points(spark, data_dir).repartition("match_id", "PointNumber").distinct()


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned point rows per rally length, ascending, missing left out."""
    return relational.frequency_table(_clean(spark, data_dir), "RallyCount")


# Windows, sorts and limits


def row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's set counts per side, numbered from the largest (ties to player 1)."""
    order = Window.partitionBy("match_id").orderBy(F.col("n").desc(), F.col("SetWinner").asc())
    return set_count_rows(spark, data_dir).withColumn("row_number", F.row_number().over(order))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned serve with the mean measured speed of its match, server and serve number."""
    clean = _clean(spark, data_dir).select("match_id", "PointNumber", "PointServer", "ServeNumber", "Speed_MPH")
    return relational.with_group_aggregate(
        clean, ["match_id", "PointServer", "ServeNumber"], F.avg(nulls.null_if("Speed_MPH", 0.0)).alias("avg_serve_speed")
    )


def share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each serve width within its match, server and serve number (missing width included)."""
    return serve_width_shares(spark, data_dir)


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set counts per match and side, largest first, ties in a fixed order."""
    return set_count_rows(spark, data_dir).orderBy(F.col("n").desc(), F.col("match_id"), F.col("SetWinner"))


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's leading side in sets (ties to player 1): the inferred winner."""
    sets = set_count_rows(spark, data_dir)
    top = relational.top_per_group(sets, ["match_id"], [F.col("n").desc(), F.col("SetWinner").asc()])
    return top.select("match_id", F.col("SetWinner").alias("MatchWinner"))


# Set operations and reshaping


def union_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player 1's and player 2's rally columns stacked; each row fills only its own pair."""
    rally = metrics.side_metrics(*_pm(spark, data_dir), ["p1_serve_avg_rally_length", "p1_return_avg_rally_length",
                                                           "p2_serve_avg_rally_length", "p2_return_avg_rally_length"])
    one = rally.filter("PointServer = 1").select("match_id", "PointServer", "p1_serve_avg_rally_length",
                                                  "p1_return_avg_rally_length")
    two = rally.filter("PointServer = 2").select("match_id", "PointServer", "p2_serve_avg_rally_length",
                                                  "p2_return_avg_rally_length")
    return relational.union_fill([one, two])


def stack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-match table cut into one frame per season and stacked again by column name.

    The table is computed once and stored in the checkpoint folder; every
    season's frame reads it back.
    """
    points, matches = _pm(spark, data_dir)
    ensure_checkpoint_dir(spark)
    stats = metrics.player_match_stats(points, matches).withColumn("season", id_season("match_id")).checkpoint()
    seasons = [r[0] for r in stats.select("season").distinct().orderBy("season").collect()]
    return relational.stack_frames([stats.filter(F.col("season").eqNullSafe(season)) for season in seasons])


def unpivot_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-match unforced errors of both players turned into one row per side."""
    wide = strict_sum(spark, data_dir)
    return relational.unpivot_sides(
        wide, ["match_id"], {"p1_unforced": 1, "p2_unforced": 2}, "unforced_errors", "PointServer"
    )


def serve_speed_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir).filter(F.col("PointServer").isin(1, 2) & F.col("ServeNumber").isin(1, 2))
    means = clean.groupBy("match_id", "PointServer", "ServeNumber").agg(
        F.avg(nulls.null_if("Speed_MPH", 0.0)).alias("avg_serve_speed")
    )
    return relational.pivot_values(means, ["match_id", "PointServer"], "ServeNumber", [1, 2], "avg_serve_speed")


def pivot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean measured speed per match and server, one column per serve number (1, 2)."""
    return serve_speed_by_number(spark, data_dir)


def serve_width_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir).filter(F.col("PointServer").isin(1, 2) & F.col("ServeNumber").isin(1, 2))
    counts = clean.groupBy("match_id", "PointServer", "ServeNumber", "ServeWidth").agg(
        F.count_distinct("PointNumber").alias("count")
    )
    return relational.share_of_group(counts, "count", ["match_id", "PointServer", "ServeNumber"])


def pivot_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-serve direction shares as five columns; the missing-width share is left out."""
    shares = serve_width_shares(spark, data_dir).filter(F.col("ServeNumber") == 1)
    wide = relational.pivot_values(shares, ["match_id", "PointServer"], "ServeWidth", list(SERVE_WIDTH_CODES), "share")
    return wide.withColumnsRenamed({code: f"perc_first_{suffix}" for code, suffix in SERVE_WIDTHS})


def set_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    points, matches = _pm(spark, data_dir)
    known = match_plans.unique_matches(matches.select("match_id"))
    sets = points.filter(F.col("SetWinner").isin(1, 2)).groupBy("match_id", "SetWinner").agg(F.count(F.lit(1)).alias("n"))
    return sets.join(known, "match_id", "left_semi")


# Scalar rules


def null_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve speeds with 0 (not measured) turned into null."""
    return tables.points(spark, data_dir).select(
        "match_id", "PointNumber", nulls.null_if("Speed_MPH", 0.0).alias("Speed_MPH")
    )


def null_if_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and speed of every cleaned point, with 0 (not measured) turned into null in every numeric column."""
    measured = _clean(spark, data_dir).select("match_id", "PointNumber", "P1DistanceRun", "P2DistanceRun", "Speed_MPH")
    return nulls.null_if_all_columns(measured, 0.0)


def null_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rally lengths per match and server, blanked below half a shot."""
    return nulls.null_where(strict_mean(spark, data_dir), ["avg_rally"], lambda c: c < 0.5)


def if_else(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match side's player name; a side code other than 1 and 2 gives a missing name."""
    per_side = _clean(spark, data_dir).select("match_id", "PointServer").distinct()
    names = match_plans.unique_matches(tables.matches(spark, data_dir).select("match_id", "player1", "player2"))
    joined = per_side.join(names, "match_id")
    second = F.when(F.col("PointServer") == 2, F.col("player2"))
    return joined.select(
        "match_id", "PointServer", nulls.if_else(F.col("PointServer") == 1, F.col("player1"), second).alias("player")
    )


def recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivoted side labels recoded from column names to side numbers as text."""
    wide = strict_sum(spark, data_dir)
    long = wide.unpivot(["match_id"], ["p1_unforced", "p2_unforced"], "PointServer", "unforced_errors")
    return long.replace({"p1_unforced": "1", "p2_unforced": "2"}, subset=["PointServer"])


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recoded side labels cast to numbers; text that is not a number becomes null."""
    return recode(spark, data_dir).withColumn("PointServer", F.col("PointServer").try_cast("double"))


def mask_when_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rally columns blanked where none of the five first-serve direction shares is known."""
    rows = metrics.side_metrics(*_pm(spark, data_dir), RALLY_COLUMNS + FIRST_DIRECTION_COLUMNS)
    return rows.withColumns({c: nulls.mask_when_all_null(c, FIRST_DIRECTION_COLUMNS) for c in RALLY_COLUMNS})


def substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw digit (character 16, 1-based, inclusive slice 16..16) of every match id."""
    return tables.matches(spark, data_dir).select(
        "match_id", nulls.substring_inclusive("match_id", 16, 16).alias("draw")
    ).distinct()


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aces of both players added and divided by the service points.

    One missing ace flag makes the total unknown; division by zero is null.
    """
    clean = _clean(spark, data_dir)
    per_server = clean.groupBy("match_id", "PointServer").agg(
        (nulls.strict_sum("P1Ace") + nulls.strict_sum("P2Ace")).alias("aces"), F.count(F.lit(1)).alias("service_points")
    )
    return per_server.withColumn("aces_per_point", nulls.ratio(F.col("aces"), F.col("service_points")))
