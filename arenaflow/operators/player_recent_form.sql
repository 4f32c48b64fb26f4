-- player_recent_form: reference result in DuckDB SQL over the raw tables.
WITH clean AS (
    SELECT *
    FROM lake_rows
    WHERE match_id IS NOT NULL AND summoner_name IS NOT NULL AND champion_name IS NOT NULL
      AND coalesce(kills >= 0 AND deaths >= 0 AND assists >= 0 AND gold_earned > 0 AND match_duration > 0, false)
),
distinct_clean AS (
    SELECT DISTINCT match_id, match_timestamp, match_duration, summoner_name, champion_name, position, team_id,
        win, kills, deaths, assists, kda, gold_earned, total_damage, cs, vision_score, match_date
    FROM clean
),
ordered AS (
    SELECT *, CASE WHEN match_timestamp > 1000000000000 THEN match_timestamp ELSE match_timestamp * 1000 END AS t FROM distinct_clean
),
rolled AS (
    SELECT summoner_name, match_id, t, champion_name, kills, deaths, assists,
        count(*) OVER w AS n, sum(kills) OVER w AS sk, sum(deaths) OVER w AS sd, sum(assists) OVER w AS sa,
        sum(CAST(win AS INTEGER)) OVER w AS sw, count(win) OVER w AS known
    FROM ordered
    WINDOW w AS (PARTITION BY summoner_name
                 ORDER BY t NULLS FIRST, match_id NULLS FIRST, champion_name NULLS FIRST, kills NULLS FIRST,
                          deaths NULLS FIRST, assists NULLS FIRST, win NULLS FIRST, team_id NULLS FIRST,
                          position NULLS FIRST, gold_earned NULLS FIRST, total_damage NULLS FIRST, cs NULLS FIRST,
                          vision_score NULLS FIRST, kda NULLS FIRST, match_duration NULLS FIRST,
                          match_timestamp NULLS FIRST, match_date NULLS FIRST
                 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT summoner_name, match_id, make_timestamp(CAST((t) AS BIGINT) * 1000) AS match_time, champion_name, kills, deaths, assists,
    CAST(n AS INTEGER) AS games_in_window,
    CASE WHEN sd = 0 THEN CAST(sk + sa AS DOUBLE) ELSE (sk + sa) / sd END AS rolling_kda,
    sw * 100.0 / nullif(known, 0) AS rolling_win_rate
FROM rolled
