"""Skew-safe per-player sequences against a plain Python computation."""

from __future__ import annotations

import random

from arenaflow.operators import players

COLUMNS = (
    "match_id string, match_timestamp bigint, match_duration int, summoner_name string, champion_name string, "
    "position string, team_id int, win boolean, kills int, deaths int, assists int, kda double, gold_earned int, "
    "total_damage bigint, cs int, vision_score int, match_date date"
)


def made_up_rows(n: int = 600, seed: int = 7):
    """Invented games: one player holds half of them; some times are in seconds, some repeat."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        name = "hot" if i % 2 == 0 else f"p{rng.randrange(12)}"
        t = 1709251200000 + rng.randrange(200) * 60_000 + rng.randrange(3) * 1000
        if i % 17 == 0:
            t //= 1000  # a second-resolution time
        win = None if i % 23 == 0 else rng.random() < 0.5
        rows.append((f"M{rng.randrange(150)}", t, 1800, name, f"c{rng.randrange(5)}", "TOP", 100, win,
                     rng.randrange(10), rng.randrange(8), rng.randrange(12), 1.0, 9000, 20000, 150, 20, None))
    return rows


def brute_form(rows, window=10):
    by_player = {}
    for r in rows:
        by_player.setdefault(r[3], []).append(r)
    out = {}
    for name, games in by_player.items():
        t = lambda r: r[1] if r[1] > 1e12 else r[1] * 1000
        games.sort(key=lambda r: (t(r), r[0], r[4], r[8], r[9], r[10], r[7] is not None, r[7] or False))
        for i, g in enumerate(games):
            frame = games[max(0, i - window + 1): i + 1]
            k, d, a = sum(x[8] for x in frame), sum(x[9] for x in frame), sum(x[10] for x in frame)
            known = [x[7] for x in frame if x[7] is not None]
            kda = float(k + a) if d == 0 else (k + a) / d
            rate = 100.0 * sum(known) / len(known) if known else None
            out.setdefault((name, g[0], t(g), g[4], g[8], g[9], g[10]), []).append((len(frame), kda, rate))
    return out


def test_recent_form_matches_brute_force_at_any_partitioning(spark):
    rows = made_up_rows()
    expected = brute_form(rows)
    for parts in (1, 7):
        df = spark.createDataFrame(rows, COLUMNS).repartition(parts)
        got = {}
        for r in players.player_recent_form(df).collect():
            key = (r["summoner_name"], r["match_id"], int(r["match_time"].timestamp() * 1000) if r["match_time"] else None,
                   r["champion_name"], r["kills"], r["deaths"], r["assists"])
            got.setdefault(key, []).append((r["games_in_window"], r["rolling_kda"], r["rolling_win_rate"]))
        assert set(got) == set(expected)
        for key in expected:
            assert sorted(got[key], key=repr) == sorted(expected[key], key=repr), key


def brute_streaks(rows):
    games = {}
    for r in rows:
        if r[7] is None:
            continue
        t = r[1] if r[1] > 1e12 else r[1] * 1000
        key = (r[3], t, r[0])
        games[key] = games.get(key, False) or r[7]
    by_player = {}
    for (name, t, m), w in sorted(games.items()):
        by_player.setdefault(name, []).append(w)
    out = {}
    for name, seq in by_player.items():
        best = {True: 0, False: 0}
        run, prev = 0, None
        for w in seq:
            run = run + 1 if w == prev else 1
            prev = w
            best[w] = max(best[w], run)
        out[name] = (len(seq), best[True], best[False], run if prev else -run)
    return out


def test_win_streaks_match_brute_force(spark):
    rows = made_up_rows()
    expected = brute_streaks(rows)
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = {r["summoner_name"]: (r["games"], r["longest_win_streak"], r["longest_loss_streak"], r["current_streak"])
           for r in players.player_win_streaks(df).collect()}
    assert got == expected


def test_windows_over_rows_never_partition_by_player_alone(spark):
    """Only the per-bucket count table may be windowed by the player alone.

    Its size per player is bounded by the minutes in the data's time span;
    windows over the rows themselves also partition by a bucket or block.
    """
    import re

    df = spark.createDataFrame(made_up_rows(50), COLUMNS)
    for plan in (
        players.player_recent_form(df)._jdf.queryExecution().executedPlan().toString(),
        players.player_win_streaks(df)._jdf.queryExecution().executedPlan().toString(),
    ):
        windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
        assert windows
        for partition_by, order_by in windows:
            keys = [k.split("#")[0].strip() for k in partition_by.split(",") if k.strip()]
            if keys in (["summoner_name"], ["summoner_name", "win"]):
                assert order_by.startswith("_bucket"), (partition_by, order_by)
