-- Every scan with shipment, company, site and product, classified.
SELECT r.id AS scan_id, r.scan_timestamp, r.rfid_tag, r.is_expected, r.is_matched, s.shipment_number,
       s.status AS shipment_status, c.company_name, d.location_name AS destination_name,
       d.esp_device_id AS scanner_device_id,
       CASE WHEN r.shipment_item_id IS NULL THEN 'Unknown/Unmatched'
            ELSE (SELECT p.product_name FROM shipment_items i JOIN products p ON p.id = i.product_id
                  WHERE i.id = r.shipment_item_id) END AS product_name,
       CASE WHEN r.is_matched THEN 'Matched & Verified'
            WHEN r.is_expected THEN 'Expected but Not Matched'
            ELSE 'Unexpected Scan' END AS scan_result
FROM rfid_scans r
JOIN shipments s ON s.id = r.shipment_id
JOIN companies c ON c.id = s.company_id
JOIN rfid_destinations d ON d.id = r.destination_id
