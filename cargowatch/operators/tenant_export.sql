WITH owned AS (SELECT DISTINCT s.id, c.owner_id FROM shipments s JOIN companies c ON c.id = s.company_id),
belongs AS (
  SELECT owner_id, 'companies' AS table_name FROM companies
  UNION ALL SELECT o.owner_id, 'trucks' FROM trucks t, (SELECT DISTINCT owner_id FROM companies) o
    WHERE EXISTS (SELECT 1 FROM companies c WHERE c.owner_id = o.owner_id AND list_contains([x.company_id FOR x IN t.companies], c.id))
  UNION ALL SELECT c.owner_id, x.kind FROM (
      SELECT company_id, 'products' AS kind FROM products UNION ALL SELECT company_id, 'rfid_destinations' FROM rfid_destinations
      UNION ALL SELECT company_id, 'shipments' FROM shipments UNION ALL SELECT company_id, 'esp_devices' FROM esp_devices
      UNION ALL SELECT company_id, 'esp_auth_log' FROM esp_auth_log UNION ALL SELECT company_id, 'audit_logs' FROM audit_logs
    ) x JOIN (SELECT DISTINCT id, owner_id FROM companies) c ON c.id = x.company_id
  UNION ALL SELECT o.owner_id, x.kind FROM (
      SELECT shipment_id, 'shipment_items' AS kind FROM shipment_items UNION ALL SELECT shipment_id, 'gps_tracking' FROM gps_tracking
      UNION ALL SELECT shipment_id, 'rfid_scans' FROM rfid_scans UNION ALL SELECT shipment_id, 'missing_products_log' FROM missing_products_log
    ) x JOIN owned o ON o.id = x.shipment_id
)
SELECT owner_id, table_name, count(*) AS row_count FROM belongs WHERE owner_id IS NOT NULL GROUP BY ALL
