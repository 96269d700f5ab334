-- Per registered device: activity in the 30 days before 2026-01-01 UTC.
SELECT d.esp_device_id, d.device_name, d.device_type, c.company_name,
       (SELECT count(DISTINCT CAST(timezone('UTC', a."timestamp") AS DATE)) FROM esp_auth_log a
          WHERE a.esp_device_id = d.esp_device_id AND a."timestamp" > TIMESTAMPTZ '2025-12-02 00:00:00+00') AS active_days_last_month,
       (SELECT count(*) FROM esp_auth_log a WHERE a.esp_device_id = d.esp_device_id
          AND a."timestamp" > TIMESTAMPTZ '2025-12-02 00:00:00+00' AND a.auth_result = 'success') AS successful_auths,
       (SELECT count(*) FROM esp_auth_log a WHERE a.esp_device_id = d.esp_device_id
          AND a."timestamp" > TIMESTAMPTZ '2025-12-02 00:00:00+00' AND a.auth_result <> 'success') AS failed_auths,
       (SELECT count(DISTINCT r.request_id) FROM api_requests r WHERE r.esp_device_id = d.esp_device_id
          AND r.endpoint IN ('/api/devices/gps/submit', '/api/devices/rfid/scan')
          AND r.received_at > TIMESTAMPTZ '2025-12-02 00:00:00+00') AS data_submissions,
       d.last_seen_at
FROM esp_devices d JOIN companies c ON c.id = d.company_id
