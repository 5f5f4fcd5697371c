WITH series AS (
    SELECT response_id, endpoint AS district, doc ->> '$.hourly_units.temperature_2m' AS unit,
           json_extract_string(doc, '$.hourly.time[*]') AS times,
           json_extract_string(doc, '$.hourly.temperature_2m[*]') AS temperatures
    FROM {{_documents}}
    WHERE feed = 'weather' AND doc IS NOT NULL
)
SELECT response_id, place::INT AS position, district, try_strptime(times[place + 1], '%Y-%m-%dT%H:%M') AS hour_local,
       TRY_CAST(temperatures[place + 1] AS DOUBLE) AS temperature, unit
FROM (SELECT *, unnest(range(least(len(times), len(temperatures), 24))) AS place FROM series)
