"""Updates to stored tables from reissued trip files and revised weather data."""
