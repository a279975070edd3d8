"""DataFrame-to-DataFrame transformations. None of them modifies a stored table.

Parameter names indicate which data layer an operator expects:

``landed``   trip rows as delivered, with all source columns (``schemas.TRIP_FILE``)
``raw``      landed rows that pass the load rules (``cleaning.raw_trips``)
``staged``   outlier-filtered trips with rounded, published columns (``staging.stage_trips``)
``clean``    the same trips with their unrounded source columns (``cleaning.clean_trips``)
``weather``  labelled daily observations, possibly with duplicate dates (``staging.label_weather``)
``mart``     one row per pickup date and weather row (``marts.daily_metrics``)
"""
