-- Per company, each figure counted on its own table.
SELECT c.id AS company_id, c.company_name, c.company_code,
       (SELECT count(*) FROM shipments s WHERE s.company_id = c.id) AS total_shipments,
       (SELECT count(*) FROM shipments s WHERE s.company_id = c.id AND s.status = 'delivered') AS delivered_shipments,
       (SELECT count(*) FROM shipments s WHERE s.company_id = c.id AND s.status = 'in_transit') AS active_shipments,
       (SELECT count(DISTINCT t.id) FROM trucks t WHERE list_contains(list_transform(t.companies, lambda x: x.company_id), c.id)) AS total_trucks,
       (SELECT count(*) FROM products p WHERE p.company_id = c.id) AS total_products,
       coalesce((SELECT sum(s.total_value) FROM shipments s WHERE s.company_id = c.id AND s.status = 'delivered'), 0) AS total_delivered_value,
       coalesce((SELECT sum(m.estimated_loss_value) FROM missing_products_log m JOIN shipments s ON s.id = m.shipment_id
                 WHERE s.company_id = c.id), 0) AS total_loss_value,
       (SELECT max(s.created_at) FROM shipments s WHERE s.company_id = c.id) AS last_shipment_date,
       (SELECT CASE WHEN sum(s.verification.total_items_expected) > 0 THEN
                 CAST(CAST((20000 * CAST(sum(s.verification.total_items_received) AS HUGEINT) + sum(s.verification.total_items_expected))
                           // (2 * sum(s.verification.total_items_expected)) AS DECIMAL(20, 0)) / 100 AS DECIMAL(10, 2)) END
          FROM shipments s WHERE s.company_id = c.id) AS overall_delivery_accuracy,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS last_refreshed
FROM companies c
