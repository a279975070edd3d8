WITH cohorts AS (
    SELECT
        count(*) FILTER (NOT is_bad_weather_day) AS fair_days,
        count(*) FILTER (is_bad_weather_day) AS bad_days,
        avg(total_trips) FILTER (NOT is_bad_weather_day) AS fair,
        avg(total_trips) FILTER (is_bad_weather_day) AS bad
    FROM mart
),
panels AS (
    SELECT 'headline_kpis' AS panel, 'all' AS item, MAP {
        'total_trips': coalesce(sum(total_trips), 0),
        'total_revenue': coalesce(sum(total_revenue), 0),
        'avg_fare': avg(avg_fare),
        'avg_tip_pct': avg(avg_tip_pct),
        'pct_card_payments': avg(pct_card_payments)
    } AS figures
    FROM mart
    UNION ALL
    SELECT 'precipitation_vs_demand', pickup_date::VARCHAR, MAP {
        'precipitation_mm': precipitation_mm, 'total_trips': total_trips,
        'total_revenue': total_revenue, 'avg_fare': avg_fare, 'temp_avg_c': temp_avg_c
    }
    FROM mart
    UNION ALL
    SELECT 'weather_demand_distribution', cohort, MAP {
        'days': count(*), 'q1': q[1], 'median': q[2], 'q3': q[3],
        'lower_whisker': min(total_trips) FILTER (NOT is_outlier),
        'upper_whisker': max(total_trips) FILTER (NOT is_outlier),
        'outlier_days': count(*) FILTER (is_outlier)
    }
    FROM cohort_days
    GROUP BY cohort, q
    UNION ALL
    SELECT 'weather_demand_lift', 'all', MAP {
        'fair_days': fair_days, 'bad_days': bad_days, 'fair_avg_trips': fair,
        'bad_avg_trips': bad, 'lift_pct': (bad - fair) / fair * 100
    }
    FROM cohorts
    UNION ALL
    SELECT 'daily_revenue_series', pickup_date::VARCHAR,
        MAP {'total_revenue': total_revenue, 'total_trips': total_trips}
    FROM mart
    UNION ALL
    SELECT 'daypart_averages', unnest(['Morning rush', 'Evening rush', 'Night']), MAP {
        'avg_trips': unnest([avg(morning_rush_trips), avg(evening_rush_trips), avg(night_trips)])
    }
    FROM mart
    UNION ALL
    SELECT 'card_share_series', pickup_date::VARCHAR, MAP {'pct_card_payments': pct_card_payments}
    FROM mart
)
SELECT panel, item, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS metric_value
FROM panels
