-- Every loss row with its shipment, company, product and category.
SELECT m.id AS log_id, m.reported_at, m.discrepancy_type, m.resolution_status, s.shipment_number,
       s.status AS shipment_status, s.delivered_at, c.company_name, c.company_code, p.product_name, p.sku,
       p.category.category_name AS product_category, m.expected_quantity, m.received_quantity, m.missing_quantity,
       m.estimated_loss_value, m.rfid_tag, m.resolution_notes
FROM missing_products_log m
JOIN shipments s ON s.id = m.shipment_id
JOIN companies c ON c.id = s.company_id
JOIN products p ON p.id = m.product_id
