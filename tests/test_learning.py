"""Live win probability and playing styles: the laws they promise, on the small tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from courtside import jobs
from courtside.plans.matches import match_winner
from courtside.plans.styles import STYLE_METRICS
from courtside.sources import tables


def test_win_probability_beats_the_share_of_wins(spark, sf_mid):
    points, matches = tables.points(spark, sf_mid), tables.matches(spark, sf_mid)
    rows = jobs.live_win_probability(spark, sf_mid)
    winners = match_winner(points, matches).select("match_id", (F.col("MatchWinner") == 1).cast("double").alias("won"))
    learnt = winners.join(matches.select("match_id", "season").distinct(), "match_id").filter("season < 2022")
    n, share = learnt.agg(F.count("*"), F.avg("won")).first()
    error = lambda guess: F.avg((guess - F.col("won")) ** 2)
    model, constant, low, high = rows.join(winners, "match_id").agg(error(F.col("p1_win")), error(F.lit(share)), F.min("p1_win"), F.max("p1_win")).first()
    assert n >= 100 and model < 0.9 * constant and 0 <= low < high <= 1


def test_without_earlier_matches_every_chance_is_a_half(spark, sf_small):
    rows = jobs.live_win_probability(spark, sf_small, first_season=0)
    assert [r[0] for r in rows.select("p1_win").distinct().collect()] == [0.5]


def test_nobody_is_nearer_to_another_style(spark, sf_mid):
    frame = jobs.player_style_groups(spark, sf_mid).toPandas()
    assert set(frame.draw) == {"1", "2"} and not frame.duplicated(["draw", "player_id"]).any()
    for _, group in frame.groupby("draw"):
        x = group[STYLE_METRICS].to_numpy()
        z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1.0)
        styles = group["style"].to_numpy()
        assert set(styles) == {1, 2, 3, 4}
        centres = np.array([z[styles == s].mean(0) for s in (1, 2, 3, 4)])
        apart = np.linalg.norm(z[:, None] - centres, axis=2)
        assert (apart[np.arange(len(z)), styles - 1] <= apart.min(1) * (1 + 1e-6)).all()
