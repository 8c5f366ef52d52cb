SELECT raceId AS race_id, count(*) AS rows FROM results GROUP BY raceId ORDER BY race_id DESC
