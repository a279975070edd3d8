-- Every response with its six arrays and, if it is invalid, the reason.
WITH documents AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS document FROM weather_responses
),
members AS (
    SELECT *, json_extract(document, [
        '$.daily.time', '$.daily.temperature_2m_max', '$.daily.temperature_2m_min',
        '$.daily.precipitation_sum', '$.daily.windspeed_10m_max', '$.daily.weathercode'
    ]) AS parts
    FROM documents
),
unpacked AS (
    SELECT *,
        [json_extract(part, '$[*]') FOR part IN parts] AS arrays,
        [json_type(part, '$[*]') FOR part IN parts] AS kinds
    FROM members
)
SELECT request_id, site, start_date, end_date, fetched_at, arrays,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_json'
        WHEN len([part FOR part IN parts IF json_type(part) = 'ARRAY']) < 6 THEN 'missing_array'
        WHEN len(list_distinct([len(kind) FOR kind IN kinds])) > 1 THEN 'unequal_length'
        WHEN NOT list_has_all(['VARCHAR'], kinds[1])
            OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], flatten(kinds[2:5]))
            OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], kinds[6])
            OR len([
                day FOR day IN json_extract_string(parts[1], '$[*]')
                IF NOT regexp_full_match(day, '\d{4}-\d{2}-\d{2}') OR try_cast(day AS DATE) IS NULL
            ]) > 0
            THEN 'bad_value'
    END AS reason
FROM unpacked
