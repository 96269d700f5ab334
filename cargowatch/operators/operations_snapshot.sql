-- One row of operating figures for 2025-12-31 (UTC).
SELECT (SELECT count(*) FROM shipments) AS total_shipments,
       (SELECT count(*) FROM shipments WHERE status IN ('pending', 'in_transit')) AS active_shipments,
       (SELECT count(*) FROM gps_tracking WHERE CAST(timezone('UTC', "timestamp") AS DATE) = DATE '2025-12-31') AS gps_points_today,
       (SELECT count(*) FROM rfid_scans WHERE CAST(timezone('UTC', scan_timestamp) AS DATE) = DATE '2025-12-31') AS rfid_scans_today
