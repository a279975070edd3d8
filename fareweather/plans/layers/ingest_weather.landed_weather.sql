SELECT * FROM ingested_days
