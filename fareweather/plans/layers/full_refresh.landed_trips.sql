SELECT * FROM taxi_trips WHERE file_month IN (SELECT month_key FROM month_catalog)
