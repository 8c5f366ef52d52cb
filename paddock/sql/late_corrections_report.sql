, v AS (
    SELECT resultId, raceId, file_date, position, points, positionOrder,
           lag(position) OVER w AS old_position, lag(points) OVER w AS old_points,
           lag(positionOrder) OVER w AS old_order, lag(file_date) OVER w AS prev_drop
    FROM res_batches
    WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date)
)
SELECT resultId AS result_id, raceId AS race_id, file_date, old_position, position AS new_position,
       old_points, points AS new_points
FROM v
WHERE prev_drop IS NOT NULL
  AND (position IS DISTINCT FROM old_position OR points IS DISTINCT FROM old_points
       OR positionOrder IS DISTINCT FROM old_order)
