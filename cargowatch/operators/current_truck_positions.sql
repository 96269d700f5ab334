-- Per active truck: newest ping over its active shipments at 2026-01-01 UTC.
WITH cand AS (
  SELECT s.truck_id, s.id AS shipment_id, s.shipment_number, s.status AS shipment_status, s.destination_location,
         s.company_id, g.id AS ping_id, g.latitude, g.longitude, g.speed, g.heading, g."timestamp",
         g.battery_level, g.signal_strength
  FROM shipments s LEFT JOIN gps_tracking g ON g.shipment_id = s.id AND g."timestamp" IS NOT NULL
  WHERE s.status IN ('pending', 'in_transit')
), pick AS (
  SELECT *, row_number() OVER (PARTITION BY truck_id
            ORDER BY ("timestamp" IS NOT NULL) DESC, "timestamp" DESC NULLS LAST, ping_id DESC NULLS LAST,
                     shipment_id DESC) AS rn
  FROM cand
)
SELECT t.id AS truck_id, t.registration_number, t.user_assigned_name AS truck_name, t.driver_name, p.shipment_id,
       p.shipment_number, p.shipment_status, p.destination_location, c.company_name,
       p.latitude AS current_latitude, p.longitude AS current_longitude, p.speed AS current_speed,
       p.heading AS current_heading, p."timestamp" AS last_updated, p.battery_level, p.signal_strength,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(p."timestamp")) / 60000000.0 AS minutes_since_update,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(p."timestamp")) < 5 * 60000000 THEN 'Active'
            WHEN (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(p."timestamp")) < 30 * 60000000 THEN 'Delayed'
            ELSE 'Offline' END AS tracking_status
FROM trucks t
LEFT JOIN pick p ON p.truck_id = t.id AND p.rn = 1
LEFT JOIN companies c ON c.id = p.company_id
WHERE t.is_active
