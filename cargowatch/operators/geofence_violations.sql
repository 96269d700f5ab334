-- Per ping: strictly outside its device's allowed box.
SELECT g.id AS ping_id, g.esp_device_id,
       coalesce(CASE WHEN d.permissions.allowed_latitude_min IS NOT NULL AND d.permissions.allowed_latitude_max IS NOT NULL
                      AND d.permissions.allowed_longitude_min IS NOT NULL AND d.permissions.allowed_longitude_max IS NOT NULL
                     THEN g.latitude < d.permissions.allowed_latitude_min OR g.latitude > d.permissions.allowed_latitude_max
                       OR g.longitude < d.permissions.allowed_longitude_min OR g.longitude > d.permissions.allowed_longitude_max
                END, false) AS outside
FROM gps_tracking g LEFT JOIN esp_devices d ON d.esp_device_id = g.esp_device_id
