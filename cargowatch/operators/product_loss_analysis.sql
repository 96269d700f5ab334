-- Per product and shipping company with losses.
WITH loss AS (
  SELECT m.*, s.company_id FROM missing_products_log m
  JOIN shipments s ON s.id = m.shipment_id
  JOIN companies c ON c.id = s.company_id
  WHERE m.product_id IN (SELECT id FROM products)
), g AS (
  SELECT product_id, company_id, count(DISTINCT shipment_id) AS incidents_count,
         sum(missing_quantity) AS total_missing_quantity, sum(estimated_loss_value) AS total_loss_value,
         avg(CAST(missing_quantity AS DOUBLE)) AS avg_missing_per_incident, max(reported_at) AS last_incident_date
  FROM loss GROUP BY product_id, company_id
)
SELECT g.product_id, p.product_name, p.sku, p.category.category_name AS category_name, g.company_id, c.company_name,
       g.incidents_count, g.total_missing_quantity, g.total_loss_value, g.avg_missing_per_incident,
       g.last_incident_date,
       CASE WHEN sh.shipped > 0
            THEN CAST(g.total_missing_quantity AS DOUBLE) * 100.0 / CAST(sh.shipped AS DOUBLE) ELSE 0.0 END
         AS loss_rate_percentage
FROM g JOIN products p ON p.id = g.product_id JOIN companies c ON c.id = g.company_id
LEFT JOIN (SELECT i.product_id, s.company_id, sum(i.quantity) AS shipped FROM shipment_items i
           JOIN shipments s ON s.id = i.shipment_id GROUP BY 1, 2) sh
  ON sh.product_id = g.product_id AND sh.company_id = g.company_id
