SELECT ra.year AS race_year, l.driverId AS driver_id, count(*) AS laps_led,
       count(DISTINCT l.raceId) AS races_led
FROM lap_times l JOIN one_races ra ON l.raceId = ra.raceId
WHERE trim(l.position) = '1'
GROUP BY ALL
