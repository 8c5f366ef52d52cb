-- Processed tables after every drop, from the raw drop tables.
WITH
drops AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date FROM raw_results UNION ALL SELECT file_date FROM raw_races
        UNION ALL SELECT file_date FROM raw_drivers UNION ALL SELECT file_date FROM raw_constructors
        UNION ALL SELECT file_date FROM raw_circuits UNION ALL SELECT file_date FROM raw_lap_times
        UNION ALL SELECT file_date FROM raw_pit_stops UNION ALL SELECT file_date FROM raw_qualifying
    ) WHERE file_date IS NOT NULL
),
-- Per drop: NULL keys rejected, lowest resultId per (race, driver), repeats once.
res_clean AS (
    SELECT DISTINCT * EXCLUDE (_lowest) FROM (
        SELECT *, min(resultId) OVER (PARTITION BY file_date, raceId, driverId) AS _lowest
        FROM raw_results WHERE resultId IS NOT NULL AND raceId IS NOT NULL
    ) WHERE resultId = _lowest
),
res_failed AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date, resultId, raceId FROM res_clean GROUP BY ALL HAVING count(*) > 1
    )
),
res_batches AS (
    SELECT * FROM res_clean WHERE file_date NOT IN (SELECT file_date FROM res_failed)
),
results AS (
    SELECT * FROM res_batches
    QUALIFY file_date = max(file_date) OVER (PARTITION BY resultId, raceId)
),
-- Of laps and stops, keys that different rows of one drop share are set aside.
lap_clean AS (
    SELECT DISTINCT * FROM raw_lap_times
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
),
lap_agreed AS (
    SELECT * FROM lap_clean QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, lap) = 1
),
lap_times AS (
    SELECT * FROM lap_agreed
    QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId, driverId, lap)
),
pit_clean AS (
    SELECT DISTINCT * FROM raw_pit_stops
    WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
),
pit_agreed AS (
    SELECT * FROM pit_clean QUALIFY count(*) OVER (PARTITION BY file_date, raceId, driverId, stop) = 1
),
pit_stops AS (
    SELECT * FROM pit_agreed
    QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId, driverId, stop)
),
qual_clean AS (
    SELECT DISTINCT * FROM raw_qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL
),
qual_failed AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date, qualifyId, raceId FROM qual_clean GROUP BY ALL HAVING count(*) > 1
    )
),
qualifying AS (
    SELECT * FROM qual_clean WHERE file_date NOT IN (SELECT file_date FROM qual_failed)
    QUALIFY file_date = max(file_date) OVER (PARTITION BY qualifyId, raceId)
),
-- Newest snapshot of each dimension.
races AS (SELECT * FROM raw_races WHERE file_date = (SELECT max(file_date) FROM raw_races)),
circuits AS (SELECT * FROM raw_circuits WHERE file_date = (SELECT max(file_date) FROM raw_circuits)),
drivers AS (
    SELECT * REPLACE (name.forename || ' ' || name.surname AS name)
    FROM raw_drivers WHERE file_date = (SELECT max(file_date) FROM raw_drivers)
),
constructors AS (
    SELECT * FROM raw_constructors WHERE file_date = (SELECT max(file_date) FROM raw_constructors)
),
race_results AS (
    SELECT r.raceId AS result_race_id, ra.year AS race_year, ra.name AS race_name,
           c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
           d.nationality AS driver_nationality, co.name AS team, r.grid,
           r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position,
           r.file_date AS result_file_date
    FROM results r
    JOIN races ra ON r.raceId = ra.raceId
    JOIN circuits c ON ra.circuitId = c.circuitId
    JOIN drivers d ON r.driverId = d.driverId
    JOIN constructors co ON r.constructorId = co.constructorId
),
driver_standings AS (
    SELECT *, CAST(rank() OVER (PARTITION BY race_year
                                ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
    FROM (
        SELECT race_year, driver_name, driver_nationality, sum(points) AS total_points,
               count(*) FILTER (WHERE position = 1) AS wins
        FROM race_results GROUP BY ALL
    )
),
constructor_standings AS (
    SELECT *, CAST(rank() OVER (PARTITION BY race_year
                                ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
    FROM (
        SELECT race_year, team, sum(points) AS total_points,
               count(*) FILTER (WHERE position = 1) AS wins
        FROM race_results GROUP BY ALL
    )
),
-- Dimension snapshot current for each drop: the newest one up to it.
drivers_asof AS (
    SELECT x.* REPLACE (name.forename || ' ' || name.surname AS name), d.file_date AS as_of
    FROM drops d JOIN raw_drivers x
      ON x.file_date = (SELECT max(y.file_date) FROM raw_drivers y WHERE y.file_date <= d.file_date)
),
constructors_asof AS (
    SELECT x.*, d.file_date AS as_of
    FROM drops d JOIN raw_constructors x
      ON x.file_date = (SELECT max(y.file_date) FROM raw_constructors y WHERE y.file_date <= d.file_date)
),
races_asof AS (
    SELECT x.*, d.file_date AS as_of
    FROM drops d JOIN raw_races x
      ON x.file_date = (SELECT max(y.file_date) FROM raw_races y WHERE y.file_date <= d.file_date)
),
scored_batches AS (
    SELECT ra.year AS race_year, co.name AS team_name, r.driverId AS driver_id,
           d.name AS driver_name, r.raceId AS race_id, r.position,
           CAST(trunc(r.points) AS INTEGER) AS points, 11 - r.position AS calculated_points,
           r.file_date
    FROM res_batches r
    JOIN drivers_asof d ON d.as_of = r.file_date AND d.driverId = r.driverId
    JOIN constructors_asof co ON co.as_of = r.file_date AND co.constructorId = r.constructorId
    JOIN races_asof ra ON ra.as_of = r.file_date AND ra.raceId = r.raceId
    WHERE r.position BETWEEN 1 AND 10
),
scored_failed AS (
    SELECT DISTINCT file_date FROM (
        SELECT file_date, driver_id, race_id FROM scored_batches GROUP BY ALL HAVING count(*) > 1
    )
),
scored AS (
    SELECT driver_id, race_id,
           arg_min_null(race_year, file_date) AS race_year,
           arg_min_null(team_name, file_date) AS team_name,
           arg_min_null(driver_name, file_date) AS driver_name,
           arg_max_null(position, file_date) AS position,
           arg_max_null(points, file_date) AS points,
           arg_max_null(calculated_points, file_date) AS calculated_points
    FROM scored_batches WHERE file_date NOT IN (SELECT file_date FROM scored_failed)
    GROUP BY driver_id, race_id
)
-- Lookups for reports: where a snapshot lists an id twice, the smallest row counts.
, one_races AS (
    SELECT * FROM races
    QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY year NULLS FIRST, circuitId NULLS FIRST, date NULLS FIRST) = 1
)
, one_drivers AS (
    SELECT * FROM drivers QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY name NULLS FIRST) = 1
)
, one_constructors AS (
    SELECT * FROM constructors QUALIFY row_number() OVER (PARTITION BY constructorId ORDER BY name NULLS FIRST) = 1
)
, one_circuits AS (
    SELECT * FROM circuits QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY name NULLS FIRST) = 1
)
