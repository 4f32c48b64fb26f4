-- attribute_lookup: reference result in DuckDB SQL over the raw tables.
SELECT match_id, summoner_name, champion_name, position, team_id, win, kills, deaths, assists, kda, gold_earned,
    CAST(total_damage AS BIGINT) AS total_damage, cs, vision_score, match_timestamp, match_duration, match_date
FROM stored_performance
WHERE champion_name = 'Vexmora'
