"""Reconcile the stored player table with the cleaned lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow import schemas

#: Columns compared between a stored row and the lake rows of its key.
COMPARED = ["champion_name", "team_id", "win", "kills", "deaths", "assists", "gold_earned"]


def serving_reconcile(stored: DataFrame, clean_rows: DataFrame) -> DataFrame:
    """Keys of the lake's matches that are ``missing``, ``extra`` or ``differs`` in the stored table.

    * missing: a lake key with no stored row;
    * extra: a stored key of a lake match with no lake row;
    * differs: no lake row of the key equals the stored row on the compared
      columns (nulls equal nulls).

    The stored side is first cut to the lake's matches with a semi join; all
    joins are on the key, so each shuffle is spread over match ids.
    """
    key = schemas.PLAYER_KEY
    lake = clean_rows.select(*key, *COMPARED)
    lake_keys = lake.select(*key).distinct()
    stored_rows = stored.select(*key, *COMPARED).join(lake.select("match_id").distinct(), "match_id", "left_semi")

    missing = lake_keys.join(stored_rows.select(*key), key, "left_anti").withColumn("status", F.lit("missing"))
    extra = stored_rows.select(*key).join(lake_keys, key, "left_anti").withColumn("status", F.lit("extra"))

    s, l = stored_rows.alias("s"), lake.alias("l")
    same = F.lit(True)
    for c in key + COMPARED:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
    matched = s.join(l, same, "left_semi")
    both = stored_rows.join(lake_keys, key, "left_semi")
    differs = both.select(*key).join(matched.select(*key), key, "left_anti").withColumn("status", F.lit("differs"))
    return missing.unionByName(extra).unionByName(differs)
