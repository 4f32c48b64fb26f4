-- match_integrity: reference result in DuckDB SQL over the raw tables.
WITH msg AS (
    SELECT "partition", "offset", CASE WHEN json_valid(try(decode(value))) THEN CAST(try(decode(value)) AS JSON) END AS j
    FROM match_messages
    WHERE topic = 'game_matches'
),
docs AS (
    SELECT "partition", "offset",
        CASE WHEN json_type(j, '$.metadata.matchId') <> 'NULL' THEN json_extract_string(j, '$.metadata.matchId') END AS match_id,
        CASE WHEN json_type(j, '$.info.participants') = 'ARRAY' THEN json_extract(j, '$.info.participants[*]') ELSE [] END AS roster,
        CASE WHEN json_type(j, '$.info.teams') = 'ARRAY' THEN json_extract(j, '$.info.teams[*]') ELSE [] END AS teams
    FROM msg
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.info') = 'OBJECT'
),
audited AS (
    SELECT "partition", "offset", match_id,
        CAST(len(roster) AS INTEGER) AS participants,
        CAST(len(teams) AS INTEGER) AS teams,
        CAST(len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 100)) AS INTEGER) AS blue_players,
        CAST(len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 200)) AS INTEGER) AS red_players,
        CAST(len(list_distinct(list_filter(list_transform(roster, lambda p: CASE WHEN json_type(p, '$.championName') <> 'NULL' THEN json_extract_string(p, '$.championName') END),
                                           lambda c: c IS NOT NULL))) AS INTEGER) AS distinct_champions,
        len(list_filter(roster, lambda p: NOT coalesce(json_type(p) = 'OBJECT' AND (CASE WHEN json_type(p, '$.puuid') <> 'NULL' THEN json_extract_string(p, '$.puuid') END) IS NOT NULL AND (CASE WHEN json_type(p, '$.summonerName') <> 'NULL' THEN json_extract_string(p, '$.summonerName') END) IS NOT NULL AND (CASE WHEN json_type(p, '$.championName') <> 'NULL' THEN json_extract_string(p, '$.championName') END) IS NOT NULL AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) IS NOT NULL AND (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.kills') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.kills') AS INTEGER) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.deaths') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.deaths') AS INTEGER) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.assists') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.assists') AS INTEGER) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.goldEarned') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.goldEarned') AS INTEGER) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.totalMinionsKilled') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.totalMinionsKilled') AS INTEGER) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.visionScore') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.visionScore') AS INTEGER) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.champLevel') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.champLevel') AS INTEGER) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.totalDamageDealtToChampions') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.totalDamageDealtToChampions') AS BIGINT) END) IS NOT NULL AND (CASE WHEN json_type(p, '$.win') = 'BOOLEAN' THEN json_extract_string(p, '$.win') = 'true' END) IS NOT NULL, false))) = 0 AS fields_ok,
        len(list_filter(roster, lambda p: NOT coalesce((CASE WHEN json_type(p, '$.win') = 'BOOLEAN' THEN json_extract_string(p, '$.win') = 'true' END) = (CASE WHEN json_type((list_filter(teams, lambda t: (CASE WHEN json_type(t, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(t, '$.teamId') AS INTEGER) END) = (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END)))[1], '$.win') = 'BOOLEAN' THEN json_extract_string((list_filter(teams, lambda t: (CASE WHEN json_type(t, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(t, '$.teamId') AS INTEGER) END) = (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END)))[1], '$.win') = 'true' END), false))) = 0 AS wins_agree,
        len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 100 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'TOP')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 100 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'JUNGLE')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 100 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'MIDDLE')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 100 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'BOTTOM')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 100 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'UTILITY')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 200 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'TOP')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 200 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'JUNGLE')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 200 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'MIDDLE')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 200 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'BOTTOM')) = 1 AND len(list_filter(roster, lambda p: (CASE WHEN json_type(p, '$.teamId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(p, '$.teamId') AS INTEGER) END) = 200 AND (CASE WHEN json_type(p, '$.teamPosition') <> 'NULL' THEN json_extract_string(p, '$.teamPosition') END) = 'UTILITY')) = 1 AS positions_ok
    FROM docs
)
SELECT *,
    participants = 10 AND teams = 2 AND blue_players = 5 AND red_players = 5 AND distinct_champions = 10
        AND fields_ok AND wins_agree AND positions_ok AS valid
FROM audited
