SELECT * FROM ingested_days WHERE site = 'city'
