SELECT * FROM res_clean WHERE file_date = (SELECT max(file_date) FROM raw_results)
