"""Analysis of the impact of weather on demand and traffic."""
