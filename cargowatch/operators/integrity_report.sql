-- Six integrity checks at 2026-01-01 UTC.
SELECT 'Orphaned Shipment Items' AS check_name,
       CAST((SELECT count(*) FROM shipment_items i WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.id = i.shipment_id)) AS INTEGER) AS issue_count,
       'High' AS severity, 'Shipment items whose shipment does not exist' AS description
UNION ALL SELECT 'Orphaned GPS Records',
       CAST((SELECT count(*) FROM gps_tracking g WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.id = g.shipment_id)) AS INTEGER), 'Medium', 'GPS pings whose shipment does not exist'
UNION ALL SELECT 'Orphaned RFID Scans',
       CAST((SELECT count(*) FROM rfid_scans r WHERE NOT EXISTS (SELECT 1 FROM shipments s WHERE s.id = r.shipment_id)) AS INTEGER), 'Medium', 'RFID scans whose shipment does not exist'
UNION ALL SELECT 'Shipments Without Items',
       CAST((SELECT count(*) FROM shipments s WHERE s.status IN ('pending', 'in_transit')
             AND NOT EXISTS (SELECT 1 FROM shipment_items i WHERE i.shipment_id = s.id)) AS INTEGER), 'High', 'Pending or in-transit shipments with no manifest lines'
UNION ALL SELECT 'Stale In-Transit Shipments',
       CAST((SELECT count(*) FROM shipments s WHERE s.status = 'in_transit'
             AND s.started_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY) AS INTEGER), 'High', 'In transit and started more than 7 days ago'
UNION ALL SELECT 'Missing Delivery Verification',
       CAST((SELECT count(*) FROM shipments s WHERE s.status IN ('delivered', 'partially_delivered')
             AND s.verification IS NULL) AS INTEGER), 'Medium', 'Completed shipments without a delivery verification'
