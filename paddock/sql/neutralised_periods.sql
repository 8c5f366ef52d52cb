, paces AS (
    SELECT raceId, lap, CAST(quantile_disc(milliseconds, 0.5) AS BIGINT) AS pace
    FROM lap_times WHERE milliseconds IS NOT NULL GROUP BY ALL
),
slow AS (
    SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY lap) AS n
    FROM (SELECT *, quantile_disc(pace, 0.5) OVER (PARTITION BY raceId) AS race_pace FROM paces)
    WHERE 5 * pace >= 6 * race_pace
)
SELECT raceId AS race_id, CAST(min(lap) AS INTEGER) AS first_lap, CAST(max(lap) AS INTEGER) AS last_lap,
       CAST(max(lap) - min(lap) + 1 AS INTEGER) AS laps, avg(pace) / any_value(race_pace) AS slowdown
FROM slow GROUP BY raceId, lap - n
