, years AS (SELECT raceId, min(year) AS race_year FROM races GROUP BY raceId),
entries AS (
    SELECT y.race_year, TRY_CAST(trim(r.laps) AS INTEGER) AS done, r.positionText IS NOT DISTINCT FROM 'R' AS retired
    FROM results r JOIN years y USING (raceId)
    WHERE y.race_year IS NOT NULL AND regexp_full_match(trim(r.laps), '[0-9]+')
),
events AS (
    SELECT race_year, done + 1 AS lap, count(*) AS retired FROM entries WHERE retired GROUP BY ALL
),
risk AS (
    SELECT e.race_year, e.lap, e.retired,
           e.retired + (SELECT count(*) FROM entries n WHERE n.race_year = e.race_year AND n.done >= e.lap) AS at_risk
    FROM events e
)
SELECT race_year, lap, at_risk, retired,
       product(1 - retired / at_risk) OVER (PARTITION BY race_year ORDER BY lap) AS still_running
FROM risk
