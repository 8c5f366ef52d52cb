, one AS (
    SELECT * FROM raw_drivers
    QUALIFY row_number() OVER (
        PARTITION BY driverId, file_date
        ORDER BY driverRef NULLS FIRST, number NULLS FIRST, code NULLS FIRST, name.forename NULLS FIRST,
                 name.surname NULLS FIRST, dob NULLS FIRST, nationality NULLS FIRST, url NULLS FIRST
    ) = 1
),
v AS (
    SELECT *, lag((driverRef, number, code, name, dob, nationality, url))
              OVER (PARTITION BY driverId ORDER BY file_date) AS prev_body
    FROM one
),
starts AS (
    SELECT * FROM v
    WHERE prev_body IS NULL OR prev_body IS DISTINCT FROM (driverRef, number, code, name, dob, nationality, url)
)
SELECT driverId AS driver_id, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) AS valid_to,
       lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) IS NULL AS is_current,
       name.forename || ' ' || name.surname AS name, number, code, nationality
FROM starts
