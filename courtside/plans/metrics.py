"""Per-player match metrics from the point log.

Every metric is a function of one match's cleaned points and of the side
``s`` (1 or 2).  Two aggregations feed them all:

1. ``groupBy(match_id)`` computes every sum, null counter and row count.
   Partial aggregation combines the rows of a match inside each task before the
   shuffle, so even a match holding a large share of all points costs one small
   row per task.
2. Rates and shares count *distinct* point numbers, so a repeated point number
   must count once.  The conditions a row meets are packed into the bits of one
   integer, merged by ``bit_or`` for each (match_id, PointNumber), and the set
   bits are counted by match.  Only keys and that integer are shuffled.

The result is joined to the matches table at match grain (never at point
grain) and turned into one row per side.

Missing values follow fixed rules: flag sums are null when any covered row has
the flag null; speeds and distances treat 0 as "not measured" and skip it;
rates whose numerator is 0 are null, not 0; every division by zero is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.nulls import ratio
from courtside.plans.matches import is_clean_point, unique_matches, winner_columns
from courtside.schema import (
    FIRST_DIRECTION_COLUMNS,
    RALLY_COLUMNS,
    SERVE_WIDTHS,
    STATS_COLUMNS,
)

SIDES = (1, 2)


def _row_aggregates() -> dict[str, Column]:
    """Per-match sums and counters over rows (clean rows only, except the set counts)."""
    PS, SN = F.col("PointServer"), F.col("ServeNumber")
    WST = F.col("WinnerShotType")
    clean = is_clean_point()

    def only_clean(x: Column) -> Column:
        return F.when(clean, x)

    aggs: dict[str, Column] = {
        "sets_p1": F.count_if(F.col("SetWinner") == 1),
        "sets_p2": F.count_if(F.col("SetWinner") == 2),
        "n_bh": F.count_if(clean & (WST == "B")),
        "n_fh": F.count_if(clean & (WST == "F")),
    }
    for s in SIDES:
        serves = PS == s
        aggs[f"n_serve_{s}"] = F.count_if(clean & serves)
        aggs[f"n_serve12_{s}"] = F.count_if(clean & serves & SN.isin(1, 2))
        for n in (1, 2):
            speed = F.when(clean & serves & (SN == n), F.nullif(F.col("Speed_MPH"), F.lit(0.0)))
            aggs[f"spd_sum_{n}_{s}"] = F.sum(speed)
            aggs[f"spd_cnt_{n}_{s}"] = F.count(speed)
        # Aces and double faults: both players' flags, credited to the server.
        for key, flag in (("ace", "Ace"), ("df", "DoubleFault")):
            both = F.col(f"P1{flag}") + F.col(f"P2{flag}")
            aggs[f"{key}_sum_{s}"] = F.sum(only_clean(F.when(serves, both)))
            aggs[f"{key}_nul_{s}"] = F.count_if(clean & serves & both.isNull())
        # The player's own flags over every point of the match.
        for key, flag in (
            ("unf", "UnfErr"),
            ("netw", "NetPointWon"),
            ("net", "NetPoint"),
            ("bpw", "BreakPointWon"),
            ("bp", "BreakPoint"),
            ("win", "Winner"),
        ):
            x = F.col(f"P{s}{flag}")
            aggs[f"{key}_sum_{s}"] = F.sum(only_clean(x))
            aggs[f"{key}_nul_{s}"] = F.count_if(clean & x.isNull())
        for key, shot in (("winbh", "B"), ("winfh", "F")):
            x = F.col(f"P{s}Winner")
            aggs[f"{key}_sum_{s}"] = F.sum(only_clean(F.when(WST == shot, x)))
            aggs[f"{key}_nul_{s}"] = F.count_if(clean & (WST == shot) & x.isNull())
        dist = only_clean(F.nullif(F.col(f"P{s}DistanceRun"), F.lit(0.0)))
        aggs[f"dist_sum_{s}"] = F.sum(dist)
        aggs[f"dist_cnt_{s}"] = F.count(dist)
        rally = only_clean(F.when(serves, F.col("RallyCount")))
        aggs[f"rally_sum_{s}"] = F.sum(rally)
        aggs[f"rally_cnt_{s}"] = F.count(rally)
        aggs[f"rally_nul_{s}"] = F.count_if(clean & serves & F.col("RallyCount").isNull())
    return aggs


#: Categories of the shares that have a bit of their own, besides the missing category.
CATEGORIES = {
    "ServeWidth": dict(SERVE_WIDTHS),
    "ServeDepth": {"CTL": "ctl", "NCTL": "not_ctl"},
    "ReturnDepth": {"D": "deep", "ND": "not_deep"},
}

#: Numerator and denominator of every count-based metric, as names of counts.
RATES = {
    "first_serve_perc": ("first", "serve"),
    "first_serve_won_perc": ("first_won", "first"),
    "second_serve_won_perc": ("second_won", "second"),
    **{f"perc_first_{suffix}": (f"first_{suffix}", "first_widths") for _, suffix in SERVE_WIDTHS},
    **{f"perc_second_{suffix}": (f"second_{suffix}", "second_widths") for _, suffix in SERVE_WIDTHS},
    "perc_ctl": ("depth_ctl", "depths"),
    "perc_deep": ("return_deep", "returns"),
}


def _share_groups() -> dict[str, tuple[str, str, Callable[[int], Column]]]:
    """By name of a share's total: the prefix of its counts, its category column, and the rows it covers."""
    serves = lambda s: F.col("PointServer") == s
    return {
        "first_widths": ("first", "ServeWidth", lambda s: serves(s) & (F.col("ServeNumber") == 1)),
        "second_widths": ("second", "ServeWidth", lambda s: serves(s) & (F.col("ServeNumber") == 2)),
        "depths": ("depth", "ServeDepth", serves),
        "returns": ("return", "ReturnDepth", serves),
    }


def distinct_point_counts(points: DataFrame, metrics: Iterable[str]) -> DataFrame | None:
    """Per match, the distinct point numbers behind the count-based ones of ``metrics``.

    A share's total counts a point number once for each category it was logged
    with, the missing one included.  Categories without a bit of their own come
    as extra rows with the category in the key.  None if no metric needs a count.
    """
    wanted = {count for metric in metrics if metric in RATES for count in RATES[metric]}
    if not wanted:
        return None
    serve, won = F.col("ServeNumber"), F.col("PointWinner")
    bits: dict[str, Column] = {}
    totals: dict[str, list[str]] = {}
    others: dict[str, list[tuple[str, Column]]] = {}
    for s in SIDES:
        side = F.col("PointServer") == s
        plain = {
            "serve": side,
            "first": side & (serve == 1),
            "second": side & (serve == 2),
            "first_won": side & (serve == 1) & (won == s),
            "second_won": side & (serve == 2) & (won == s),
        }
        bits |= {f"{name}_{s}": condition for name, condition in plain.items() if name in wanted}
        for total, (prefix, column, covers) in _share_groups().items():
            if total in wanted:
                named = {f"{prefix}_{suffix}_{s}": covers(s) & (F.col(column) == code) for code, suffix in CATEGORIES[column].items()}
                missing = f"{prefix}_missing_{s}"
                bits |= named | {missing: covers(s) & F.col(column).isNull()}
                totals[f"{total}_{s}"] = [*named, missing]
                others.setdefault(column, []).append((missing, covers(s)))

    place = {name: 1 << i for i, name in enumerate(bits)}
    pack = lambda found: sum((F.when(condition, F.lit(place[name])).otherwise(0) for name, condition in found), F.lit(0).cast("long"))
    row = F.struct(F.lit(None).cast("string").alias("other"), pack(bits.items()).alias("bits"))
    rows = F.array(row)
    if others:
        is_other = {c: F.coalesce(~F.col(c).isin(*CATEGORIES[c]), F.lit(False)) for c in others}
        extra = [
            F.when(is_other[c], F.struct(F.concat(F.lit(f"{c}="), F.col(c)).alias("other"), pack(found).alias("bits")))
            for c, found in others.items()
        ]
        any_other = reduce(Column.__or__, is_other.values())
        rows = F.when(any_other, F.filter(F.array(row, *extra), lambda x: x.isNotNull())).otherwise(rows)
    keyed = points.filter(is_clean_point()).select("match_id", "PointNumber", F.inline(rows))
    merged = keyed.groupBy("match_id", "PointNumber", "other").agg(F.bit_or("bits").alias("bits"))
    counted = merged.groupBy("match_id").agg(
        *(F.count_if(F.col("bits").bitwiseAND(F.lit(bit)) != 0).alias(name) for name, bit in place.items())
    )
    return counted.withColumns({total: sum((F.col(name) for name in names), F.lit(0)) for total, names in totals.items()})


def point_rollup(points: DataFrame, metrics: Iterable[str] | None = None) -> DataFrame:
    """One row per match with every sum, counter and distinct count that ``metrics`` (default: all) need.

    Set counts cover all rows of the match; everything else covers only its
    clean points.  Columns no metric asks for are pruned by the optimizer.
    """
    rows = points.groupBy("match_id").agg(*(c.alias(name) for name, c in _row_aggregates().items()))
    counts = distinct_point_counts(points, METRIC_BUILDERS if metrics is None else metrics)
    return rows if counts is None else rows.join(counts, "match_id", "left")


def _strict(total: str, nulls: str) -> Column:
    """A sum that is null when any covered row had a null."""
    return F.when(F.col(nulls) == 0, F.col(total))


def _rate(numerator: str, denominator: str) -> Column:
    """Count-based rate: null when the numerator is 0 or the denominator is 0."""
    return ratio(F.nullif(F.col(numerator), F.lit(0)), F.col(denominator))


def _rally(s: int) -> Column:
    """Mean rally length of the points served by ``s`` (null rules in module doc)."""
    both_serve = (F.col("n_serve_1") > 0) & (F.col("n_serve_2") > 0)
    mean = F.when(F.col(f"rally_nul_{s}") == 0, ratio(F.col(f"rally_sum_{s}"), F.col(f"rally_cnt_{s}")))
    return F.when(both_serve & (mean >= 0.5), mean)


def _rally_column(name: str) -> Callable[[int], Column]:
    owner = int(name[1])
    role = name.split("_")[1]

    def build(s: int) -> Column:
        if s != owner:
            return F.lit(None).cast("double")
        return _rally(s if role == "serve" else 3 - s)

    return build


def _metric_builders() -> dict[str, Callable[[int], Column]]:
    """Column builders of the 30 metrics, each a function of the side."""
    m: dict[str, Callable[[int], Column]] = {
        "avg_first_serve_speed": lambda s: ratio(F.col(f"spd_sum_1_{s}"), F.col(f"spd_cnt_1_{s}")),
        "avg_second_serve_speed": lambda s: ratio(F.col(f"spd_sum_2_{s}"), F.col(f"spd_cnt_2_{s}")),
        "aces": lambda s: _strict(f"ace_sum_{s}", f"ace_nul_{s}"),
        "dfs": lambda s: _strict(f"df_sum_{s}", f"df_nul_{s}"),
        "unforced_errors": lambda s: _strict(f"unf_sum_{s}", f"unf_nul_{s}"),
        "net_perc": lambda s: ratio(_strict(f"netw_sum_{s}", f"netw_nul_{s}"), _strict(f"net_sum_{s}", f"net_nul_{s}")),
        "bp_perc": lambda s: ratio(_strict(f"bpw_sum_{s}", f"bpw_nul_{s}"), _strict(f"bp_sum_{s}", f"bp_nul_{s}")),
        "winners": lambda s: _strict(f"win_sum_{s}", f"win_nul_{s}"),
        "winners_bh": lambda s: F.when(F.col("n_bh") > 0, _strict(f"winbh_sum_{s}", f"winbh_nul_{s}")),
        "winners_fh": lambda s: F.when(F.col("n_fh") > 0, _strict(f"winfh_sum_{s}", f"winfh_nul_{s}")),
        "avg_dist_run": lambda s: ratio(F.col(f"dist_sum_{s}"), F.col(f"dist_cnt_{s}")),
    }
    for name in RALLY_COLUMNS:
        m[name] = _rally_column(name)
    for name, (numerator, denominator) in RATES.items():
        # Deep returns of side s are the points its opponent served.
        side = (lambda s: 3 - s) if name == "perc_deep" else (lambda s: s)
        m[name] = lambda s, n=numerator, d=denominator, side=side: _rate(f"{n}_{side(s)}", f"{d}_{side(s)}")
    return m


METRIC_BUILDERS = _metric_builders()


def _has_serve(s: int) -> Column:
    """Side ``s`` served at least one clean point on a first or second serve."""
    return F.col(f"n_serve12_{s}") > 0


def per_side(
    match_rows: DataFrame,
    columns: dict[str, Callable[[int], Column]],
    keep: Callable[[int], Column],
    keys: Iterable[str] = ("match_id",),
) -> DataFrame:
    """Turns one row per match into one row per side with ``PointServer`` = 1 or 2."""
    keys = list(keys)
    structs = [
        F.struct(
            F.lit(s).alias("PointServer"),
            *[build(s).alias(name) for name, build in columns.items()],
            keep(s).alias("_keep"),
        )
        for s in SIDES
    ]
    return (
        match_rows.select(*keys, F.inline(F.array(*structs)))
        .filter(F.col("_keep"))
        .drop("_keep")
    )


def side_metrics(
    points: DataFrame, matches: DataFrame, metrics: Iterable[str], rollup: DataFrame | None = None
) -> DataFrame:
    """``(match_id, PointServer, *metrics)`` for every side that served a clean point.

    Only points of matches with a matches row count; the semi-join runs at
    match grain after aggregation.  Pass ``rollup`` (from :func:`point_rollup`)
    to build several metric tables from one aggregation.
    """
    metrics = list(metrics)
    rollup = point_rollup(points, metrics) if rollup is None else rollup
    known = unique_matches(matches.select("match_id"))
    rows = rollup.join(known, "match_id", "left_semi")
    return per_side(rows, {name: METRIC_BUILDERS[name] for name in metrics}, _has_serve)


def player_match_rows(
    points: DataFrame, matches: DataFrame, keep: Iterable[str] = (), metrics: Iterable[str] | None = None
) -> DataFrame:
    """The player-match table plus, on request, ``MatchWinner`` and the side's stored ``player_id``.

    With ``metrics`` only those metrics are computed and returned.

    One row per side that served a clean first or second serve, in matches that
    have a matches row and a completed set.  The four rally columns are blanked
    when the row has no first-serve direction share at all (direction not
    tracked).
    """
    keep = list(keep)
    metrics = list(METRIC_BUILDERS if metrics is None else metrics)
    rally = [c for c in RALLY_COLUMNS if c in metrics]
    needed = {*metrics, *(FIRST_DIRECTION_COLUMNS if rally else [])}
    rollup = point_rollup(points, needed)
    wanted = ["match_id", "player1", "player2"] + (["player1_id", "player2_id"] if "player_id" in keep else [])
    names = unique_matches(matches.select(*wanted))
    won = winner_columns(F.col("sets_p1"), F.col("sets_p2"), F.col("player1"), F.col("player2"))
    rows = (
        rollup.filter((F.col("sets_p1") + F.col("sets_p2")) > 0)
        .join(names, "match_id", "inner")
        .withColumns({"wonby": won["wonby"], "MatchWinner": won["MatchWinner"]})
    )
    columns = {name: build for name, build in METRIC_BUILDERS.items() if name in needed}
    columns["wonby"] = lambda s: F.col("wonby")
    columns["player"] = lambda s: F.col("player1") if s == 1 else F.col("player2")
    if "MatchWinner" in keep:
        columns["MatchWinner"] = lambda s: F.col("MatchWinner")
    if "player_id" in keep:
        columns["player_id"] = lambda s: F.col("player1_id") if s == 1 else F.col("player2_id")
    sided = per_side(rows, columns, _has_serve)
    if rally:
        tracked = F.coalesce(*[F.col(c) for c in FIRST_DIRECTION_COLUMNS]).isNotNull()
        sided = sided.withColumns({c: F.when(tracked, F.col(c)) for c in rally})
    left_out = set(METRIC_BUILDERS) - set(metrics)
    return sided.select(*(c for c in STATS_COLUMNS if c not in left_out), *keep)


def player_match_stats(points: DataFrame, matches: DataFrame) -> DataFrame:
    """The player-match table: 30 metrics, the match winner and the player's name."""
    return player_match_rows(points, matches)


def player_labels(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Name of the player of each match side and of the match winner.

    Same rows as :func:`player_match_stats`, without the metrics.
    """
    rollup = point_rollup(points, metrics=())
    names = unique_matches(matches.select("match_id", "player1", "player2"))
    won = winner_columns(F.col("sets_p1"), F.col("sets_p2"), F.col("player1"), F.col("player2"))
    rows = (
        rollup.filter((F.col("sets_p1") + F.col("sets_p2")) > 0)
        .join(names, "match_id", "inner")
        .withColumn("wonby", won["wonby"])
    )
    columns = {
        "player": lambda s: F.col("player1") if s == 1 else F.col("player2"),
        "wonby": lambda s: F.col("wonby"),
    }
    return per_side(rows, columns, _has_serve)
