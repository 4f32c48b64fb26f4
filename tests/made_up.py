"""Invented match messages for the stream tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

START = 1_709_251_200_000  # 2024-03-01T00:00Z in milliseconds


def player(name: str = "p", **fields) -> dict:
    """An invented participant; ``fields`` replace or add JSON fields."""
    return {
        "participantId": 1, "summonerName": name, "championName": "Ahri", "teamId": 100, "teamPosition": "TOP", "win": True,
        "kills": 1, "deaths": 1, "assists": 1, "totalDamageDealtToChampions": 100, "goldEarned": 100,
        "totalMinionsKilled": 1, "neutralMinionsKilled": 1, "visionScore": 1, **fields,
    }


def match(match_id: str, created, players: list, duration=1800) -> bytes:
    info = {"gameCreation": created, "gameDuration": duration, "participants": players}
    return json.dumps({"metadata": {"matchId": match_id}, "info": info}).encode()


def write_log(folder: str, messages: list[tuple[int, int, int, bytes | None]]) -> None:
    """Add one file of messages (partition, offset, broker time in ms, value) to an archive of the topic."""
    os.makedirs(folder, exist_ok=True)
    name = f"{folder}/part-{len(os.listdir(folder)):03d}.parquet"
    arrived = [dt.datetime.fromtimestamp(m[2] / 1000, dt.timezone.utc) for m in messages]
    pq.write_table(
        pa.table(
            {
                "topic": ["game_matches"] * len(messages),
                "partition": pa.array([m[0] for m in messages], pa.int32()),
                "offset": pa.array([m[1] for m in messages], pa.int64()),
                "timestamp": pa.array(arrived, pa.timestamp("us", tz="UTC")),
                "value": pa.array([m[3] for m in messages], pa.binary()),
            }
        ),
        name,
    )
    # The archive's files are read in the order of their times.
    os.utime(name, (START / 1000 + len(os.listdir(folder)),) * 2)
