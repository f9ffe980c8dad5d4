-- requires: dim_races
SELECT circuit_name, locality, country_name, CAST(count(*) AS BIGINT) AS races,
       min(TRY_CAST(trim(season) AS INTEGER)) AS first_season,
       max(TRY_CAST(trim(season) AS INTEGER)) AS last_season
FROM dim_races GROUP BY circuit_name, locality, country_name
