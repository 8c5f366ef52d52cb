SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
FROM lap_times
