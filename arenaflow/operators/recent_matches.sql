-- recent_matches: reference result in DuckDB SQL over the raw tables.
WITH clean AS (
    SELECT *
    FROM lake_rows
    WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
),
daily AS (
    SELECT ingest_date, match_id, match_timestamp, match_duration, match_date,
        coalesce(bool_or(team_id = 100 AND win), false) AS blue_team_win,
        CAST(coalesce(sum(kills) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_kills,
        CAST(coalesce(sum(deaths) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_deaths,
        CAST(coalesce(sum(assists) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_assists,
        CAST(coalesce(sum(gold_earned) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_gold,
        CAST(coalesce(sum(total_damage) FILTER (WHERE team_id = 100), 0) AS BIGINT) AS blue_damage,
        CAST(coalesce(sum(kills) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_kills,
        CAST(coalesce(sum(deaths) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_deaths,
        CAST(coalesce(sum(assists) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_assists,
        CAST(coalesce(sum(gold_earned) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_gold,
        CAST(coalesce(sum(total_damage) FILTER (WHERE team_id = 200), 0) AS BIGINT) AS red_damage,
        count(*) AS total_players
    FROM clean
    GROUP BY ingest_date, match_id, match_timestamp, match_duration, match_date
),
latest AS (
    SELECT * FROM daily
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingest_date DESC, match_timestamp DESC NULLS LAST, match_duration DESC NULLS LAST, match_date DESC NULLS LAST, blue_team_win DESC NULLS LAST, blue_kills DESC NULLS LAST, blue_deaths DESC NULLS LAST, blue_assists DESC NULLS LAST, blue_gold DESC NULLS LAST, blue_damage DESC NULLS LAST, red_kills DESC NULLS LAST, red_deaths DESC NULLS LAST, red_assists DESC NULLS LAST, red_gold DESC NULLS LAST, red_damage DESC NULLS LAST, total_players DESC NULLS LAST) = 1
)
SELECT CAST(row_number() OVER (ORDER BY match_timestamp DESC NULLS LAST, match_id) AS INTEGER) AS rank,
    match_id, match_timestamp, match_duration, match_date, blue_team_win, blue_kills, red_kills, blue_gold,
    red_gold, total_players
FROM latest
QUALIFY rank <= 20
