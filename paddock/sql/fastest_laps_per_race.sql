SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds AS lap_ms, time AS lap_time
FROM lap_times l
WHERE milliseconds = (SELECT min(x.milliseconds) FROM lap_times x WHERE x.raceId = l.raceId)
