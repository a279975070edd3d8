SELECT * FROM latest_readings WHERE site = 'city'
