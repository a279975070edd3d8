SELECT pickup_date, pct_card_payments FROM mart
