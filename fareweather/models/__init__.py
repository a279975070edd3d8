"""Demand, trip and fare models.

Models are fitted on Spark aggregates: sums, or a grid whose size does not grow with the number of
trips. Predictions are columns that Spark computes for every row. Arguments follow the naming
conventions in ``fareweather.operators``.
"""

from datetime import date

# Predictive models train on dates before the cutoff and predict for dates on or after it.
DEFAULT_CUTOFF = date(2023, 10, 1)
