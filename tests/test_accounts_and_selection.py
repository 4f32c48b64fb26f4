"""Names of accounts, champion statistics up to now, and the choice of a win model, each against another way."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from arenaflow import jobs
from arenaflow.operators import flatten, sittings, stats
from arenaflow.plans import models
from arenaflow.sources import tables
from compare import assert_same_rows

EPOCH = dt.datetime(1970, 1, 1)
LAST_MS = 253_402_300_799_999


def played_at(created):
    """The time of a whole number of milliseconds, or of seconds up to 1e12; None for anything else."""
    if type(created) is not int:
        return None
    ms = created if created > 10**12 else created * 1000
    return EPOCH + dt.timedelta(milliseconds=ms) if -62_135_596_800_000 <= ms <= LAST_MS else None


def names_by_hand(documents):
    seen = defaultdict(lambda: (set(), set()))
    for text in documents:
        try:
            match = json.loads(text)
            match_id, info = match["metadata"]["matchId"], match["info"]
            roster = info["participants"] or []
        except (TypeError, ValueError, KeyError):
            continue
        for p in roster if isinstance(match_id, str) else []:
            who = (p.get("puuid"), p.get("summonerName"))
            if all(isinstance(x, str) and x for x in who):
                matches, times = seen[who]
                matches.add(match_id)
                times.add(played_at(info.get("gameCreation")))
    rows = {who: (len(m), min(t - {None}, default=None), max(t - {None}, default=None)) for who, (m, t) in seen.items()}
    current, accounts = {}, defaultdict(int)
    for (puuid, name), (_, _, last) in rows.items():
        accounts[name] += 1
        rank = (-((last - EPOCH).total_seconds() if last else -1e18), name.encode())
        current[puuid] = min(current.get(puuid, (rank, name)), (rank, name))
    return [(puuid, name, *figures, current[puuid][1] == name, accounts[name]) for (puuid, name), figures in rows.items()]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_names_equal_those_counted_by_hand(spark, request, folder):
    d = request.getfixturevalue(folder)
    sent = tables.read_table(spark, d, "match_messages").where("topic = 'game_matches'").select("value").collect()
    fetched = tables.read_table(spark, d, "api_responses").where("http_status = 200").select("body").collect()
    documents = [bytes(r[0]).decode("utf-8", "replace") for r in sent if r[0] is not None] + [r[0] for r in fetched]
    result = jobs.player_names(spark, d)
    assert_same_rows([tuple(r) for r in result.collect()], names_by_hand(documents), result.columns)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_landing_the_waiting_messages_changes_only_live_games(spark, request, folder):
    d = request.getfixturevalue(folder)
    lake, messages = tables.read_table(spark, d, "lake_rows"), tables.read_table(spark, d, "match_messages")
    now = {r["champion_name"]: r.asDict() for r in stats.current_champion_stats(lake, messages).collect()}
    landed = {(r[0], r[1]) for r in lake.select("kafka_partition", "kafka_offset").distinct().collect()}
    rows = flatten.landed_rows(messages)
    waiting = spark.createDataFrame([r for r in rows.collect() if (r["kafka_partition"], r["kafka_offset"]) not in landed], rows.schema)
    full = lake.unionByName(waiting.select(*lake.columns))
    before = {r["champion_name"]: r["games_played"] for r in stats.all_time_champion_stats(lake).collect()}
    after = {r["champion_name"]: r.asDict() for r in stats.all_time_champion_stats(full).collect()}
    assert now.keys() == after.keys()
    for name, row in now.items():
        assert row["live_games"] == row["games_played"] - before.get(name, 0)
        assert all(row[c] == v if v is None or c in ("champion_name", "games_played") else abs(row[c] - v) < 0.00501 for c, v in after[name].items())
    assert sum(r["live_games"] for r in now.values()) > 0
    then = {r["champion_name"]: r.asDict() for r in stats.current_champion_stats(full, messages.union(messages)).collect()}
    assert then == {name: {**row, "live_games": 0} for name, row in now.items()}


def test_a_break_of_just_the_limit_does_not_end_a_sitting(spark):
    start = 1_709_251_200
    # Made up for the test: a long game spans a short one, and seconds are mixed with milliseconds.
    games = [("a", start, 7200, True), ("a", start * 1000 + 60_000, 600, False), ("a", start + 7200 + 1800, 60, None),
             ("a", start + 7200 + 1800 + 60 + 1801, 60, True), ("b", start, 60, True), ("b", None, 60, True), ("b", 2**62, 60, True)]
    rows = spark.createDataFrame(games, "summoner_name string, match_timestamp bigint, match_duration int, win boolean")
    found = sittings.player_sittings(rows).orderBy("summoner_name", "started_at").collect()
    assert [(r["summoner_name"], r["games"], r["wins"], r["played_s"]) for r in found] == [("a", 3, 1, 7860), ("a", 1, 1, 60), ("b", 1, 1, 60)]


def test_the_better_model_is_saved_and_can_be_loaded(spark, tiny_dir, workdir):
    lake = tables.read_table(spark, tiny_dir, "lake_rows")
    found = {r["model"]: r for r in models.select_model(lake, f"{workdir}/model").collect()}
    logistic, forest = found["logistic"], found["forest"]
    assert (logistic["n_train"], logistic["n_test"]) == (forest["n_train"], forest["n_test"])
    rows = models.complete_rows(models.extended_features(lake, models.BASE_FEATURES), models.EXTENDED_FEATURES)
    assert logistic["n_train"] + logistic["n_test"] == rows.count()
    assert forest["chosen"] == (forest["roc_auc"] > logistic["roc_auc"]) and logistic["chosen"] != forest["chosen"]
    saved = models.load_model(f"{workdir}/model")
    features = models.EXTENDED_FEATURES if forest["chosen"] else models.BASE_FEATURES
    unseen = rows.where(models.split_flag(["match_id"], 42, 0.3))
    scored = models.win_probability(saved, unseen, features).select("label", "win_probability").collect()
    won = [r[1] for r in scored if r[0] == 1]
    lost = [r[1] for r in scored if r[0] == 0]
    by_pairs = sum((w > x) + (w == x) / 2 for w in won for x in lost) / (len(won) * len(lost))
    assert abs(by_pairs - max(logistic["roc_auc"], forest["roc_auc"])) < 1e-9


def test_without_rows_no_model_is_chosen(spark, tiny_dir, workdir):
    with pytest.raises(models.EmptyTrainingSet):
        models.select_model(tables.read_table(spark, tiny_dir, "lake_rows").where("false"), f"{workdir}/model")
