"""Metric expressions against exact Python arithmetic on many generated inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from arenaflow.functions import metrics as M


def generated(n: int = 3000, seed: int = 11):
    """Random stat lines and epochs, with zeros, negatives and nulls mixed in."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        kills = rng.choice([None, 0, 1, 2, 3, 7, 15, 25, -1]) if rng.random() < 0.1 else rng.randrange(0, 40)
        deaths = rng.choice([None, 0, -1, -2, 8, 40, 64]) if rng.random() < 0.2 else rng.randrange(0, 30)
        assists = rng.randrange(0, 50)
        gold = rng.choice([None, 0, 1]) if rng.random() < 0.05 else rng.randrange(1, 30000)
        duration = rng.choice([None, 0, 60, 1]) if rng.random() < 0.05 else rng.randrange(1, 4000)
        epoch = rng.randrange(1_000_000_000_001, 4_000_000_000_000)
        if rng.random() < 0.3:
            epoch //= 1000  # the same kind of instant in seconds
        elif rng.random() < 0.05:
            epoch = rng.randrange(0, 250_000_000_000)  # small epochs read as seconds
        rows.append((kills, deaths, assists, gold, duration, None if rng.random() < 0.02 else epoch))
    return rows


def exact_round(numerator: int, denominator: int, mode) -> float:
    return float((Decimal(numerator) / Decimal(denominator)).quantize(Decimal("0.01"), rounding=mode))


def test_metrics_match_exact_arithmetic(spark):
    rows = generated()
    df = spark.createDataFrame(rows, "kills int, deaths int, assists int, gold int, duration int, epoch bigint")
    out = df.select(
        M.kda("kills", "deaths", "assists").alias("kda"),
        M.kda_landed("kills", "deaths", "assists").alias("landed"),
        M.kda_api("kills", "deaths", "assists").alias("api"),
        M.per_minute("gold", "duration").alias("gpm"),
        M.utc_date("epoch").alias("date"),
        M.utc_hour("epoch").alias("hour"),
        M.utc_day_of_week("epoch").alias("dow"),
    ).collect()
    for (k, d, a, g, dur, e), r in zip(rows, out):
        if k is None or d is None:
            assert r["kda"] is None
        else:
            expect = float(k + a) if d == 0 else exact_round(k + a, d, ROUND_HALF_UP)
            assert r["kda"] == expect, (k, d, a, r["kda"], expect)
            landed = exact_round(k + a, d, ROUND_HALF_EVEN) if d > 0 else float(k + a)
            assert r["landed"] == landed, (k, d, a)
            assert r["api"] == exact_round(k + a, max(d, 1), ROUND_HALF_EVEN)
        if g is None or dur is None or dur == 0:
            assert r["gpm"] is None
        else:
            # The rate is defined as gold / (duration / 60) in doubles, rounded half up.
            rate = Decimal(repr(g / (dur / 60))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert r["gpm"] == float(rate), (g, dur)
        if e is None:
            assert r["date"] is None and r["hour"] is None
        else:
            ms = e if e > 10**12 else e * 1000
            t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
            assert (r["date"], r["hour"], r["dow"]) == (t.date(), t.hour, t.isoweekday() % 7 + 1)


def test_rounded_mean_is_exact_and_order_free(spark):
    rng = random.Random(5)
    # Generated groups whose exact means often fall on a tie of the third decimal.
    values = [(g, rng.choice([2.3, 2.31, 1.005, 0.125, 3.0, 2.675])) for g in range(40) for _ in range(rng.randrange(1, 9))]
    df = spark.createDataFrame(values, "g int, v double")
    got = {}
    for parts in (1, 6):
        got[parts] = {
            r["g"]: r["m"] for r in df.repartition(parts).groupBy("g").agg(M.rounded_mean(F.col("v")).alias("m")).collect()
        }
    assert got[1] == got[6]
    for g in got[1]:
        vs = [Decimal(str(v)) for gg, v in values if gg == g]
        exact = (sum(vs) / len(vs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[1][g] == float(exact), (g, vs)
