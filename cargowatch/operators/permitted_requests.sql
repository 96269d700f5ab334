-- Device submissions and whether the device holds the endpoint's permission.
SELECT r.request_id,
       CASE WHEN r.endpoint = '/api/devices/gps/submit' THEN 'can_send_gps' ELSE 'can_send_rfid' END AS permission,
       coalesce(CASE WHEN r.endpoint = '/api/devices/gps/submit' THEN d.permissions.can_send_gps
                     ELSE d.permissions.can_send_rfid END, false) AS permitted
FROM (SELECT DISTINCT request_id, endpoint, esp_device_id FROM api_requests
      WHERE method = 'POST' AND endpoint IN ('/api/devices/gps/submit', '/api/devices/rfid/scan')) r
LEFT JOIN esp_devices d ON d.esp_device_id = r.esp_device_id
