SELECT request_id, site, start_date, end_date, reason
FROM checked_responses
WHERE reason IS NOT NULL
