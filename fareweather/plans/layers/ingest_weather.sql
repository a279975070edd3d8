SELECT * EXCLUDE (is_bad) FROM labelled_weather
