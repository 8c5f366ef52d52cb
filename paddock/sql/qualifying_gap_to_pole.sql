, parsed AS (
    SELECT raceId, driverId, constructorId, position,
           list_min([t FOR t IN [
               CASE WHEN regexp_full_match(trim(q1), '(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})')
                    THEN coalesce(TRY_CAST(nullif(regexp_extract(trim(q1), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 1), '') AS BIGINT), 0) * 60000
                         + CAST(regexp_extract(trim(q1), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000
                         + CAST(regexp_extract(trim(q1), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 3) AS BIGINT) END,
               CASE WHEN regexp_full_match(trim(q2), '(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})')
                    THEN coalesce(TRY_CAST(nullif(regexp_extract(trim(q2), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 1), '') AS BIGINT), 0) * 60000
                         + CAST(regexp_extract(trim(q2), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000
                         + CAST(regexp_extract(trim(q2), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 3) AS BIGINT) END,
               CASE WHEN regexp_full_match(trim(q3), '(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})')
                    THEN coalesce(TRY_CAST(nullif(regexp_extract(trim(q3), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 1), '') AS BIGINT), 0) * 60000
                         + CAST(regexp_extract(trim(q3), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000
                         + CAST(regexp_extract(trim(q3), '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 3) AS BIGINT) END
           ] IF t IS NOT NULL]) AS best_ms
    FROM qualifying
)
SELECT raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, position,
       CAST(best_ms AS INTEGER) AS best_ms,
       CAST(best_ms - min(best_ms) OVER (PARTITION BY raceId) AS INTEGER) AS gap_ms,
       (best_ms - min(best_ms) OVER (PARTITION BY raceId)) / min(best_ms) OVER (PARTITION BY raceId) AS gap_pct
FROM parsed WHERE best_ms IS NOT NULL
