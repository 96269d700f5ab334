-- Newest fifty auth log rows per registered device.
SELECT esp_device_id, CAST(rank AS INTEGER) AS rank, log_id, auth_result, ip_address, endpoint, "timestamp" FROM (
  SELECT a.esp_device_id, row_number() OVER (PARTITION BY a.esp_device_id ORDER BY a."timestamp" DESC NULLS LAST, a.id DESC) AS rank,
         a.id AS log_id, a.auth_result, a.ip_address, a.endpoint, a."timestamp"
  FROM esp_auth_log a WHERE a.esp_device_id IN (SELECT esp_device_id FROM esp_devices)
) x WHERE rank <= 50
