"""Demand and revenue by location and time."""
