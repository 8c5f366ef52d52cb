SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
FROM pit_stops
