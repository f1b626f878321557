"""Playing styles: players of a draw grouped by their serve, net, shot and movement metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.reports import stats_with_winner
from courtside.storage import staged

STYLE_METRICS = [
    "avg_first_serve_speed", "first_serve_perc", "first_serve_won_perc", "net_perc",
    "winners", "unforced_errors", "avg_dist_run", "perc_deep",
]


def style_profiles(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean metrics of every registered player by draw; players lacking one of them are left out."""
    rows = stats_with_winner(points, matches, STYLE_METRICS).filter("draw in ('1', '2') and player_id is not null")
    return rows.groupBy("draw", "player_id").agg(*(F.avg(m).alias(m) for m in STYLE_METRICS)).dropna()


def scaled(profiles: DataFrame) -> DataFrame:
    """``profiles`` with ``z``: the metrics at mean 0 and deviation 1 within their draw, 0 where nothing varies."""
    spread = profiles.groupBy("draw").agg(
        *(F.avg(m).alias(f"mean_{m}") for m in STYLE_METRICS), *(F.stddev_pop(m).alias(f"dev_{m}") for m in STYLE_METRICS)
    )
    # A deviation at the level of rounding means that the metric does not vary.
    varies = lambda m: F.col(f"dev_{m}") > 1e-12 * F.greatest(F.lit(1.0), F.abs(f"mean_{m}"))
    z = [F.when(varies(m), (F.col(m) - F.col(f"mean_{m}")) / F.col(f"dev_{m}")).otherwise(0.0) for m in STYLE_METRICS]
    return profiles.join(spread, "draw").select(*profiles.columns, F.array(*z).alias("z"))


def nearest(rows: DataFrame, centres: dict[str, list[list[float]]]) -> DataFrame:
    """``rows`` with ``own``: squared distance to the nearest centre of their draw, and its place."""
    table = rows.sparkSession.createDataFrame(list(centres.items()), "draw string, centres array<array<double>>")
    squared = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
    own = F.array_min(F.transform("centres", lambda c, i: F.struct(squared(F.col("z"), c).alias("apart"), i.alias("place"))))
    return rows.join(F.broadcast(table), "draw").withColumn("own", own).drop("centres")


def player_style_groups(
    spark: SparkSession, points: DataFrame, matches: DataFrame, groups: int = 4, max_rounds: int = 500
) -> DataFrame:
    """Mean metrics and ``style`` (1 to ``groups``) of every player, so that nobody is nearer to another style.

    The first centres are profiles far from each other.  Players then move to
    the nearest centre and centres to the mean of their players until nothing
    moves.  A group that runs empty restarts at the player farthest from its
    centre.  Only centres reach the driver, a few numbers for each draw.
    """
    rows = staged(spark, scaled(style_profiles(points, matches)), "style-profiles")
    first = rows.groupBy("draw").agg(F.min("z").alias("z")).collect()
    centres = {row.draw: [row.z] for row in first}
    farthest = F.max(F.struct("own.apart", "z")).alias("farthest")
    for _ in range(groups - 1 if centres else 0):
        for row in nearest(rows, centres).groupBy("draw").agg(farthest).collect():
            if row.farthest.apart > 0:
                centres[row.draw].append(row.farthest.z)

    mean = F.array(*(F.avg(F.col("z")[i]) for i in range(len(STYLE_METRICS)))).alias("mean")
    for _ in range(max_rounds if centres else 0):
        found = nearest(rows, centres).groupBy("draw", "own.place").agg(mean, farthest).collect()
        moved = {draw: [None] * len(places) for draw, places in centres.items()}
        for row in found:
            moved[row.draw][row.place] = row.mean
        for draw, places in moved.items():
            spare = sorted((row.farthest for row in found if row.draw == draw), reverse=True)
            for place in (i for i, centre in enumerate(places) if centre is None):
                places[place] = spare.pop(0).z
        settled = all(abs(a - b) < 1e-9 for d in centres for c, m in zip(centres[d], moved[d]) for a, b in zip(c, m))
        if settled:
            break
        centres = moved
    else:
        if centres:
            raise RuntimeError(f"the styles did not settle within {max_rounds} rounds")
    return nearest(rows, centres).select("draw", "player_id", *STYLE_METRICS, (F.col("own.place") + 1).alias("style"))
