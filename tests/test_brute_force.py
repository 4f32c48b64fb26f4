"""Queries without reference SQL, checked against plain Python over the same tables."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from arenaflow import jobs
from arenaflow.sources import tables

POSITIONS = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def raw_messages(tables_dir, topic="game_matches"):
    t = pq.read_table(tables.table_path(tables_dir, "match_messages")).to_pylist()
    return [r for r in t if r["topic"] == topic]


def as_json(value):
    if value is None:
        return None
    try:
        return json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, json.JSONDecodeError):
        return None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def brute_integrity(doc):
    info = doc["info"]
    roster = info.get("participants") if isinstance(info.get("participants"), list) else []
    roster = [p if isinstance(p, dict) else {} for p in roster]
    teams = info.get("teams") if isinstance(info.get("teams"), list) else []
    teams = [t if isinstance(t, dict) else {} for t in teams]
    required = ["puuid", "summonerName", "championName", "teamPosition", "teamId", "win", "kills", "deaths",
                "assists", "goldEarned", "totalDamageDealtToChampions", "totalMinionsKilled", "visionScore", "champLevel"]
    typed = {"teamId": is_int, "kills": is_int, "deaths": is_int, "assists": is_int, "goldEarned": is_int,
             "totalDamageDealtToChampions": is_int, "totalMinionsKilled": is_int, "visionScore": is_int,
             "champLevel": is_int, "win": lambda v: isinstance(v, bool)}

    def present(p, f):
        v = p.get(f)
        return v is not None and typed.get(f, lambda x: not isinstance(x, (dict, list)))(v)

    def team_of(p):
        return p.get("teamId") if is_int(p.get("teamId")) else None

    def win_of(x):
        return x.get("win") if isinstance(x.get("win"), bool) else None

    fields_ok = all(all(present(p, f) for f in required) for p in roster)
    agree = True
    for p in roster:
        match = [t for t in teams if is_int(t.get("teamId")) and t.get("teamId") == team_of(p)]
        tw = win_of(match[0]) if match else None
        if win_of(p) is None or tw is None or win_of(p) != tw:
            agree = False
    champs = {p.get("championName") for p in roster if p.get("championName") is not None}
    positions_ok = all(
        sum(1 for p in roster if team_of(p) == side and p.get("teamPosition") == pos) == 1
        for side in (100, 200) for pos in POSITIONS
    )
    blue = sum(1 for p in roster if team_of(p) == 100)
    red = sum(1 for p in roster if team_of(p) == 200)
    valid = len(roster) == 10 and len(teams) == 2 and blue == 5 and red == 5 and len(champs) == 10 and fields_ok and agree and positions_ok
    return (len(roster), len(teams), blue, red, len(champs), fields_ok, agree, positions_ok, valid)


def test_match_integrity(spark, tables_dir):
    expected = {}
    for m in raw_messages(tables_dir):
        doc = as_json(m["value"])
        if isinstance(doc, dict) and isinstance(doc.get("info"), dict):
            expected[(m["partition"], m["offset"])] = brute_integrity(doc)
    got = {
        (r["partition"], r["offset"]): (r["participants"], r["teams"], r["blue_players"], r["red_players"],
                                        r["distinct_champions"], r["fields_ok"], r["wins_agree"], r["positions_ok"], r["valid"])
        for r in jobs.match_integrity(spark, tables_dir).collect()
    }
    assert got == expected


def test_quarantine_reasons(spark, tables_dir):
    expected = {}
    for m in raw_messages(tables_dir):
        doc = as_json(m["value"])
        roster = doc.get("info", {}).get("participants") if isinstance(doc, dict) and isinstance(doc.get("info"), dict) else None
        if m["value"] is None:
            expected[(m["partition"], m["offset"])] = "null_value"
        elif not isinstance(doc, dict):
            expected[(m["partition"], m["offset"])] = "not_json"
        elif not isinstance(roster, list) or not roster:
            expected[(m["partition"], m["offset"])] = "no_participants"
    got = {(r["partition"], r["offset"]): r["reason"] for r in jobs.quarantine_bad_messages(spark, tables_dir).collect()}
    assert got == expected


def test_conform_documents(spark, tables_dir):
    from arenaflow import schemas

    defaults = {"string": "", "bigint": 0, "int": 0, "double": 0.0, "boolean": False}
    expected = []
    for m in raw_messages(tables_dir, topic="game-matches"):
        doc = as_json(m["value"])
        if not isinstance(doc, dict):
            continue
        row = []
        for name, dtype in schemas.DOCUMENT_FIELDS:
            t = dtype.simpleString()
            if name not in doc:
                row.append(defaults[t])
                continue
            v = doc[name]
            ok = (t == "string" and isinstance(v, str)) or (t == "boolean" and isinstance(v, bool)) or (
                t in ("int", "bigint") and is_int(v) and (t == "bigint" or -2**31 <= v < 2**31)) or (
                t == "double" and isinstance(v, (int, float)) and not isinstance(v, bool))
            row.append((float(v) if t == "double" else v) if ok else None)
        expected.append(tuple(row))
    got = [tuple(r) for r in jobs.conform_documents(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_approximate_counts_within_five_percent(spark, small_dir):
    from arenaflow.operators import flatten

    live = flatten.live_rows(tables.read_table(spark, small_dir, "match_messages"))
    exact = {}
    for r in live.select("timestamp", "summoner_name").collect():
        if r["timestamp"] is None:
            continue
        ms = r["timestamp"] if r["timestamp"] > 1e12 else r["timestamp"] * 1000
        exact.setdefault(ms // 86_400_000, set()).add(r["summoner_name"])
    for row in jobs.approx_daily_players(spark, small_dir).collect():
        day = (row["play_date"].toordinal() - 719163)
        true = len({n for n in exact[day] if n is not None})
        assert abs(row["players_est"] - true) <= 0.05 * true


def test_gold_percentiles_rank_error(spark, small_dir):
    from pyspark.sql import functions as F

    from arenaflow.operators import quality

    feats = quality.with_features(quality.clean(tables.read_table(spark, small_dir, "lake_rows")))
    values = {}
    for r in feats.where(F.col("gold_per_minute").isNotNull()).select("position", "gold_per_minute").collect():
        values.setdefault(r["position"], []).append(r["gold_per_minute"])
    for row in jobs.gold_percentiles_by_position(spark, small_dir).collect():
        vals = sorted(values[row["position"]])
        n = len(vals)
        assert row["rows"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_api_ingest_publishes_each_match_once(spark, small_dir):
    rows = jobs.api_match_ingest(spark, small_dir)
    published = {r["match_id"] for r in tables.read_table(spark, small_dir, "published_ids").collect()}
    got = rows.collect()
    assert not {r["match_id"] for r in got} & published
    per_match = {}
    for r in got:
        per_match.setdefault(r["match_id"], set()).add(r["ingestion_timestamp"])
    assert all(len(v) == 1 for v in per_match.values())
    assert all(r["kafka_offset"] == 0 and r["kafka_partition"] == 0 for r in got)
