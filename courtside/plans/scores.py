"""Scores from the point log: scorelines of matches and the tie-breaks in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.nulls import ratio
from courtside.plans.matches import match_winner, unique_matches
from courtside.plans.quality import current_played_points
from courtside.plans.reports import numbered_points

GAME = ["match_id", "SetNo", "GameNo"]


def match_scorelines(points: DataFrame, matches: DataFrame, tiebreaks: DataFrame) -> DataFrame:
    """The score of every match as the sport writes it, such as ``6-4 3-6 7-6(5)``.

    The winner's games come first in every set (side 1's without a winner).  The
    winner of a game's last point won the game.  A set that ended in a tie-break
    shows the points its loser won in it.  An unfinished set is listed as it stands.
    """
    won_by = lambda s: F.count_if(F.col("PointWinner") == s)
    last = F.max_by("PointWinner", F.struct("point_no", "PointNumber"))
    numbered = numbered_points(points, matches, "SetNo", "GameNo", "PointWinner")
    games = numbered.groupBy(*GAME).agg(last.alias("winner"), won_by(1).alias("p1"), won_by(2).alias("p2"))
    sets = games.groupBy("match_id", "SetNo").agg(
        F.count_if(F.col("winner") == 1).alias("g1"),
        F.count_if(F.col("winner") == 2).alias("g2"),
        F.max(F.struct("GameNo", "winner", "p1", "p2")).alias("last"),
    )
    marks = tiebreaks.select(*GAME, F.lit(True).alias("tiebreak")).distinct()
    lost = F.when(F.col("tiebreak"), F.when(F.col("last.winner") == 1, F.col("last.p2")).when(F.col("last.winner") == 2, F.col("last.p1")))
    sets = sets.withColumn("GameNo", F.col("last.GameNo")).join(marks, GAME, "left").withColumn("lost", lost)
    whole = sets.groupBy("match_id").agg(
        F.array_sort(F.collect_list(F.struct("SetNo", "g1", "g2", "lost"))).alias("sets"),
        F.sum("g1").alias("games_p1"),
        F.sum("g2").alias("games_p2"),
    )
    leader = match_winner(points, matches).select("match_id", "MatchWinner")
    first_leads = F.coalesce(F.col("MatchWinner"), F.lit(1)) == 1

    def written(played):
        games_won = F.when(first_leads, F.concat_ws("-", played.g1, played.g2)).otherwise(F.concat_ws("-", played.g2, played.g1))
        return F.concat(games_won, F.coalesce(F.concat(F.lit("("), played.lost.cast("string"), F.lit(")")), F.lit("")))

    return whole.join(leader, "match_id", "left").select(
        "match_id", F.array_join(F.transform("sets", written), " ").alias("score"), "games_p1", "games_p2"
    )


def tiebreak_record(points: DataFrame, matches: DataFrame, tiebreaks: DataFrame) -> DataFrame:
    """Tie-breaks, their points and the sets they decided, played and won per registered player.

    A tie-break that ended no set, because a player retired, counts in all but
    ``sets_won``.
    """
    marks = tiebreaks.select(*GAME).distinct()
    set_winner = F.nullif(F.col("SetWinner"), F.lit(0))
    current = current_played_points(points, matches, "SetNo", "GameNo", "PointWinner", "SetWinner")
    played = current.join(marks, GAME, "left_semi").groupBy(*GAME).agg(
        F.count("*").alias("points"),
        *(F.count_if(F.col("PointWinner") == s).alias(f"won_{s}") for s in (1, 2)),
        F.min(set_winner).alias("first"),
        F.max(set_winner).alias("last"),
    )
    ids = unique_matches(matches.select("match_id", "player1_id", "player2_id"))
    ids = ids.filter(~F.col("player1_id").eqNullSafe(F.col("player2_id")))
    side = lambda s: F.struct(
        F.col(f"player{s}_id").alias("player_id"),
        F.col(f"won_{s}").alias("won"),
        ((F.col("first") == s) & (F.col("last") == s)).alias("took_set"),
    )
    rows = played.join(ids, "match_id").select("points", F.inline(F.array(side(1), side(2)))).filter("player_id is not null")
    return rows.groupBy("player_id").agg(
        F.count("*").alias("tiebreaks"),
        F.sum("points").alias("points"),
        F.sum("won").alias("points_won"),
        F.count_if("took_set").alias("sets_won"),
    ).withColumn("point_rate", ratio(F.col("points_won"), F.col("points")))
