SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, name, dob, nationality, file_date
FROM drivers
