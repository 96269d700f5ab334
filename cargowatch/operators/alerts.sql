-- Live alert feed at 2026-01-01 UTC.
WITH ships AS (
  SELECT s.*, c.company_name FROM shipments s JOIN companies c ON c.id = s.company_id
), truck_last AS (
  SELECT truck_id, max("timestamp") AS last_ping FROM gps_tracking WHERE "timestamp" IS NOT NULL GROUP BY truck_id
)
SELECT 'GPS_OFFLINE' AS alert_type, 'High' AS severity,
       'Truck ' || coalesce(t.user_assigned_name, '') || ' has not sent GPS data for '
         || CAST((2 * (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_ping)) + 60000000) // 120000000 AS VARCHAR)
         || ' minutes' AS message,
       s.id AS shipment_id, s.shipment_number, s.company_name, l.last_ping AS last_update
FROM ships s JOIN trucks t ON t.id = s.truck_id JOIN truck_last l ON l.truck_id = s.truck_id
WHERE s.status IN ('pending', 'in_transit')
  AND epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_ping) > 30 * 60000000
UNION ALL
SELECT 'DELAYED_DELIVERY', 'Medium', 'Shipment ' || s.shipment_number || ' is past estimated arrival time',
       s.id, s.shipment_number, s.company_name, s.estimated_arrival
FROM ships s WHERE s.status = 'in_transit' AND s.estimated_arrival < TIMESTAMPTZ '2026-01-01 00:00:00+00'
UNION ALL
SELECT 'MISSING_PRODUCTS', 'High',
       CAST(m.missing_quantity AS VARCHAR) || ' units of ' || p.product_name || ' missing in shipment ' || s.shipment_number,
       s.id, s.shipment_number, s.company_name, m.reported_at
FROM missing_products_log m JOIN products p ON p.id = m.product_id JOIN ships s ON s.id = m.shipment_id
WHERE m.resolution_status = 'open'
