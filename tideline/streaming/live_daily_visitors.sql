-- Distinct visitors per event day over every event row with a valid day.
SELECT try_strptime(event_date, '%Y%m%d')::DATE AS event_day, CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors
FROM web_events
WHERE try_strptime(event_date, '%Y%m%d') IS NOT NULL
GROUP BY 1
