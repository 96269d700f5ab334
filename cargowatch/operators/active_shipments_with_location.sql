-- Active shipments with the shipment's latest ping (greatest time, then greatest ping id).
WITH ranked AS (
  SELECT g.*, row_number() OVER (PARTITION BY shipment_id ORDER BY "timestamp" DESC, id DESC) AS rn
  FROM gps_tracking g WHERE "timestamp" IS NOT NULL
)
SELECT s.id, s.shipment_number, s.company_id, c.company_name, s.truck_id, t.registration_number,
       t.user_assigned_name AS truck_name, s.status, s.origin_location, s.destination_location, s.started_at,
       s.estimated_arrival, r.latitude AS current_latitude, r.longitude AS current_longitude,
       r.speed AS current_speed, r."timestamp" AS last_updated
FROM shipments s
JOIN companies c ON c.id = s.company_id
JOIN trucks t ON t.id = s.truck_id
LEFT JOIN ranked r ON r.shipment_id = s.id AND r.rn = 1
WHERE s.status IN ('pending', 'in_transit')
