, staged AS (SELECT file_date, count(*) AS staged_rows FROM scored_batches GROUP BY file_date),
firsts AS (
    SELECT driver_id, race_id, min(file_date) AS first FROM scored_batches
    WHERE file_date NOT IN (SELECT file_date FROM scored_failed) GROUP BY ALL
),
new AS (SELECT first AS file_date, count(*) AS new_keys FROM firsts GROUP BY first),
rows AS (
    SELECT d.file_date, coalesce(s.staged_rows, 0) AS staged_rows, coalesce(n.new_keys, 0) AS new_keys
    FROM drops d LEFT JOIN staged s USING (file_date) LEFT JOIN new n USING (file_date)
)
SELECT file_date, CAST(staged_rows AS BIGINT) AS staged_rows,
       CAST(sum(new_keys) OVER (ORDER BY file_date) AS BIGINT) AS target_rows,
       CAST(new_keys AS BIGINT) AS inserted, CAST(staged_rows - new_keys AS BIGINT) AS matched
FROM rows ORDER BY file_date
