-- Completed shipments per company and UTC delivery month; percentages rounded half away from zero.
WITH done AS (
  SELECT s.*, (SELECT sum(m.estimated_loss_value) FROM missing_products_log m WHERE m.shipment_id = s.id) AS loss
  FROM shipments s
  WHERE s.status IN ('delivered', 'partially_delivered') AND s.company_id IN (SELECT id FROM companies)
), g AS (
  SELECT company_id, date_trunc('month', timezone('UTC', delivered_at)) AS month, count(*) AS total_deliveries,
         count(*) FILTER (WHERE status = 'delivered') AS successful_deliveries,
         count(*) FILTER (WHERE status = 'partially_delivered') AS partial_deliveries,
         count(*) FILTER (WHERE delivered_at <= estimated_arrival) AS on_time_count,
         sum(verification.total_items_expected) AS total_items_shipped,
         sum(verification.total_items_received) AS total_items_received,
         sum(verification.total_items_missing) AS total_items_missing,
         sum(total_value) AS total_value_delivered,
         coalesce(sum(loss), 0) AS total_loss_value
  FROM done GROUP BY 1, 2
)
SELECT g.company_id, c.company_name, g.month, g.total_deliveries, g.successful_deliveries, g.partial_deliveries,
       g.on_time_count,
       CAST(CAST((20000 * CAST(g.on_time_count AS HUGEINT) + g.total_deliveries) // (2 * g.total_deliveries)
                 AS DECIMAL(20, 0)) / 100 AS DECIMAL(10, 2)) AS on_time_percentage,
       g.total_items_shipped, g.total_items_received, g.total_items_missing,
       CASE WHEN g.total_items_shipped > 0 THEN
         CAST(CAST((20000 * CAST(g.total_items_received AS HUGEINT) + g.total_items_shipped) // (2 * g.total_items_shipped)
                   AS DECIMAL(20, 0)) / 100 AS DECIMAL(10, 2)) END AS delivery_accuracy_percentage,
       g.total_value_delivered, g.total_loss_value
FROM g JOIN companies c ON c.id = g.company_id
