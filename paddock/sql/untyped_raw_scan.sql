SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_results
WHERE file_date = (SELECT max(file_date) FROM raw_results)
