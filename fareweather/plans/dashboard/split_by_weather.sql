SELECT pickup_date, cohort, total_trips, is_outlier FROM cohort_days
