"""Knockout brackets against a fold in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from courtside.plans import draws


def fold(entries, results):
    """Every match as (draw, round, number, a, b, winner), one draw at a time."""
    found = set()
    for draw in {e[0] for e in entries}:
        places = {p: player for d, p, player in entries if d == draw and p > 0 and player is not None}
        if any(n > 1 for n in Counter(places.values()).values()):
            continue
        beat = {(w, l) for d, w, l in results if d == draw}
        number = 0
        while places and (len(places) > 1 or max(places) > 1):
            number += 1
            halves, places = places, {}
            for block in sorted({(p + 1) // 2 for p in halves}):
                low, high = 2 * block - 1, 2 * block
                if low in halves and high in halves:
                    a, b = halves[low], halves[high]
                    wins = [x for x, y in ((a, b), (b, a)) if (x, y) in beat]
                    places[block] = wins[0] if len(wins) == 1 else None
                    found.add((draw, number, block, a, b, places[block]))
                else:
                    places[block] = halves.get(low, halves.get(high))
    return found


def test_brackets_with_byes_gaps_and_faulty_sheets(spark, tmp_path):
    # Made-up draws: a full one, byes, a missing and a contradictory result, a double entry, a lone player.
    dice = random.Random(5)
    entries, results = [], []
    for draw, size in ((1, 8), (2, 13), (3, 32), (4, 1), (5, 6)):
        players = dice.sample(range(100 * draw, 100 * draw + 90), size)
        entries += [(draw, p + 1, None if draw == 2 and p in (3, 4, 5) else player) for p, player in enumerate(players)]
        results += [(draw, w, l) for i, w in enumerate(players) for l in players[i + 1 :]]  # the upper half always wins
    entries += [(6, 1, 7), (6, 2, 8), (6, 3, 7), (6, 4, 9), (7, 0, 1), (7, 5, 71), (7, 8, 72)]
    results = [r for r in results if r[0] != 5 or dice.random() < 0.6] + [(6, 7, 8), (7, 72, 71), (7, 71, 999)]
    first = entries[0][2], entries[1][2]
    results += [(1, first[1], first[0])]  # also reported the other way round
    sheet = spark.createDataFrame(entries + entries[:9], "draw_id long, position int, player_id long")
    list_ = spark.createDataFrame(dice.sample(results, len(results)) + results[:20], "draw_id long, winner_id long, loser_id long")
    rows = draws.knockout_brackets(spark, sheet, list_, str(tmp_path))
    got = [tuple(r) for r in rows.collect()]
    assert set(got) == fold(entries, results) and len(set(got)) == len(got)
    assert sum(r[0] == 3 for r in got) == 31 and not any(r[0] in (4, 6) for r in got)
    assert (7, 3, 1, 71, 72, 72) not in got and (7, 2, 2, 71, 72, 72) in got
    twice = spark.read.parquet(str(tmp_path / "double_entries")).collect()
    assert [tuple(r) for r in twice] == [(6, 7, 2)]
    stray = spark.read.parquet(str(tmp_path / "stray_results"))
    assert stray.filter("draw_id = 7").select("low", "high").collect() == [(71, 999)]


def test_no_draws(spark, tmp_path):
    sheet = spark.createDataFrame([], "draw_id long, position int, player_id long")
    results = spark.createDataFrame([], "draw_id long, winner_id long, loser_id long")
    assert draws.knockout_brackets(spark, sheet, results, str(tmp_path)).count() == 0
