"""Flatteners on small hand-made messages covering each missing-field policy."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from arenaflow.operators import flatten

# Made-up match messages for the test; names and ids are invented.
GOLDEN = {
    "metadata": {"matchId": "NA1_1234567890"},
    "info": {
        "gameCreation": 1673000000000,
        "gameDuration": 1800,
        "participants": [
            {
                "participantId": 1, "summonerName": "Player1", "championName": "Ahri", "teamId": 100,
                "teamPosition": "MIDDLE", "win": True, "kills": 10, "deaths": 2, "assists": 15,
                "totalDamageDealtToChampions": 50000, "goldEarned": 15000, "totalMinionsKilled": 180,
                "neutralMinionsKilled": 20, "visionScore": 30,
            }
        ],
    },
}


def player(**over):
    base = dict(GOLDEN["info"]["participants"][0])
    for k, v in over.items():
        if v is ...:
            base.pop(k, None)
        else:
            base[k] = v
    return base


def match(match_id="M1", creation=1673000000000, duration=1800, players=None, **info_extra):
    info = {"gameCreation": creation, "gameDuration": duration, "participants": [player()] if players is None else players}
    info.update(info_extra)
    meta = {} if match_id is ... else {"matchId": match_id}
    return {"metadata": meta, "info": info}


def messages(spark, values, topic="game_matches"):
    rows = []
    for i, v in enumerate(values):
        raw = None if v is None else (v if isinstance(v, (str, bytes)) else json.dumps(v))
        data = raw.encode() if isinstance(raw, str) else raw
        rows.append((topic, i % 3, 100 + i, dt.datetime(2024, 3, 5, 12, 0, i, tzinfo=dt.timezone.utc), data))
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


def test_golden_example(spark):
    row = flatten.live_rows(messages(spark, [GOLDEN])).collect()[0]
    assert row["participant_id"] == "1"
    assert row["cs"] == 200
    assert row["kda"] == 12.5
    assert row["gold_per_minute"] == 500.0
    assert row["damage_per_minute"] == 1666.67
    assert row["cs_per_minute"] == 6.67
    assert row["@timestamp"] == 1673000000000


def test_missing_neutral_minions_per_flattener(spark):
    msg = messages(spark, [match(players=[player(neutralMinionsKilled=...)])])
    assert flatten.live_rows(msg).collect()[0]["cs"] is None
    assert flatten.strict_rows(msg).collect()[0]["cs"] == 180
    assert flatten.landed_rows(msg).collect()[0]["cs"] == 180


def test_missing_kills_per_flattener(spark):
    msg = messages(spark, [match(players=[player(), player(kills=..., summonerName="P2")])])
    live = {r["summoner_name"]: r for r in flatten.live_rows(msg).collect()}
    assert live["P2"]["kills"] is None and live["P2"]["kda"] is None
    assert flatten.strict_rows(msg).count() == 0
    landed = {r["summoner_name"]: r for r in flatten.landed_rows(msg).collect()}
    assert landed["P2"]["kills"] == 0 and landed["P2"]["kda"] == 7.5


def test_missing_participant_id_and_match_id(spark):
    msg = messages(spark, [match(match_id=..., players=[player(participantId=...)])])
    assert flatten.live_rows(msg).collect()[0]["participant_id"] is None
    assert flatten.live_rows(msg).collect()[0]["match_id"] is None
    assert flatten.strict_rows(msg).count() == 0
    assert flatten.landed_rows(msg).collect()[0]["match_id"] == "unknown"


def test_wrongly_typed_field_reads_as_null(spark):
    msg = messages(spark, [match(players=[player(goldEarned="15000")])])
    row = flatten.live_rows(msg).collect()[0]
    assert row["gold_earned"] is None and row["kills"] == 10
    assert flatten.strict_rows(msg).count() == 0


def test_bad_messages_give_no_rows_and_are_quarantined(spark):
    # Made-up broken payloads: truncated JSON, another JSON type, a flat record, an empty roster.
    values = ['{"metadata": {"matchId": "X"}, "info": {"partic', "[1, 2]", {"match_id": "F", "kills": 1},
              match(players=[]), None, GOLDEN]
    msg = messages(spark, values)
    assert flatten.live_rows(msg).count() == 1
    reasons = sorted((r["offset"], r["reason"]) for r in flatten.quarantine(msg).collect())
    assert reasons == [(100, "not_json"), (101, "not_json"), (102, "no_participants"),
                       (103, "no_participants"), (104, "null_value")]


def test_zero_duration_gives_null_rates(spark):
    row = flatten.live_rows(messages(spark, [match(duration=0)])).collect()[0]
    assert row["gold_per_minute"] is None and row["cs_per_minute"] is None


@pytest.mark.parametrize("kills,deaths,assists,live,landed", [(1, 8, 0, 0.13, 0.12), (3, 0, 4, 7.0, 7.0), (1, 40, 0, 0.03, 0.02)])
def test_kda_rounding_by_path(spark, kills, deaths, assists, live, landed):
    msg = messages(spark, [match(players=[player(kills=kills, deaths=deaths, assists=assists)])])
    assert flatten.live_rows(msg).collect()[0]["kda"] == live
    assert flatten.landed_rows(msg).collect()[0]["kda"] == landed


def test_negative_deaths(spark):
    msg = messages(spark, [match(players=[player(kills=2, deaths=-1, assists=2)])])
    assert flatten.live_rows(msg).collect()[0]["kda"] == -4.0
    assert flatten.landed_rows(msg).collect()[0]["kda"] == 4.0


def test_match_date_reads_seconds_and_milliseconds_alike(spark):
    msg = messages(spark, [match(creation=1673000000000), match(match_id="M2", creation=1673000000)])
    dates = {r["match_id"]: r["match_date"] for r in flatten.landed_rows(msg).collect()}
    assert dates == {"M1": dt.date(2023, 1, 6), "M2": dt.date(2023, 1, 6)}


def test_landing_lineage(spark):
    row = flatten.landed_rows(messages(spark, [GOLDEN])).collect()[0]
    assert (row["kafka_partition"], row["kafka_offset"]) == (0, 100)
    assert row["ingestion_timestamp"] == "2024-03-05T12:00:00.000000"
    assert row["ingest_date"] == dt.date(2024, 3, 5)


def test_conform_documents_defaults_and_nulls(spark):
    # A made-up flat record with one explicit null and one wrongly typed field.
    flat = {"match_id": "F1", "kills": 3, "deaths": None, "win": "yes", "extra": 1}
    rows = flatten.conform_documents(messages(spark, [flat, "not json"], topic="game-matches")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["match_id"] == "F1" and r["kills"] == 3
    assert r["deaths"] is None and r["win"] is None
    assert r["summoner_name"] == "" and r["timestamp"] == 0 and r["kda"] == 0.0 and r["assists"] == 0
    assert len(r) == 20


def test_api_rows_policy(spark):
    from arenaflow import schemas

    full = match(players=[player(teamPosition=...)])
    partial = match(match_id="M2", players=[player(visionScore=...)])
    df = messages(spark, [full, partial])
    parsed = flatten.parse_matches(df, schemas.MATCH)
    rows = flatten.api_rows(parsed).collect()
    assert [r["match_id"] for r in rows] == ["M1"]
    assert rows[0]["position"] == "UNK" and rows[0]["match_timestamp"] == 1673000000
    assert rows[0]["match_date"] == "2023-01-06"


def test_one_rule_for_what_a_message_is(spark):
    from arenaflow.operators import quality

    good = json.dumps(GOLDEN)
    repeated = good[:-1] + ', "metadata": {"matchId": "LAST"}}'
    # Made-up faults: stray text, a second value, a cut, an array around the object, and another JSON type.
    faulty = [good + " x", good + good, good + "," + good, good + "] x", good + ",", good[:-1], f"[{good}]", "7", "null", ""]
    df = messages(spark, [good, f" {good} \n", repeated, repeated, *faulty, None])
    assert [r["match_id"] for r in flatten.live_rows(df).collect()] == ["NA1_1234567890"] * 2 + ["LAST"] * 2
    reasons = {r["offset"] - 100: r["reason"] for r in flatten.quarantine(df).collect()}
    assert reasons == {4 + i: "not_json" for i in range(len(faulty))} | {4 + len(faulty): "null_value"}
    report = quality.duplicate_delivery_report(df).collect()
    assert {r["match_id"]: r["deliveries"] for r in report} == {"NA1_1234567890": 2, "LAST": 2}


def test_text_fields_take_text_only(spark):
    # Made-up values of wrong JSON types.
    wrong = [player(summonerName=123), player(championName={"a": 1}), player(teamPosition=True), player(summonerName=None)]
    df = messages(spark, [match(players=[player(), p]) for p in wrong] + [match(match_id=5)])
    assert flatten.strict_rows(df).count() == 0
    rows = flatten.live_rows(df.where("offset = 100")).orderBy("summoner_name").collect()
    assert [r["summoner_name"] for r in rows] == [None, "Player1"]


def test_conforming_takes_the_last_of_repeated_keys(spark):
    df = messages(spark, ['{"kills": 1, "kills": 2, "deaths": null, "position": 5}', '{"kills": 1} x'], "game-matches")
    (row,) = flatten.conform_documents(df).collect()
    assert (row["kills"], row["deaths"], row["position"], row["match_id"], row["assists"]) == (2, None, None, "", 0)
