-- Device ids with more than five failures in the 24 hours before 2026-01-01 UTC.
SELECT esp_device_id, count(*) AS failed_attempts, max("timestamp") AS last_failed_attempt,
       CASE WHEN bool_or(ip_address IS NULL)
            THEN list_concat(list_sort(list_distinct(list(ip_address))), [NULL])
            ELSE list_sort(list_distinct(list(ip_address))) END AS ip_addresses
FROM esp_auth_log
WHERE auth_result <> 'success' AND "timestamp" > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY esp_device_id HAVING count(*) > 5
