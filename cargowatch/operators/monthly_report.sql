-- Per company: December 2025 (UTC) shipments and losses, reported at 2026-01-01 UTC.
WITH ms AS (
  SELECT * FROM shipments WHERE created_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
), f AS (
  SELECT c.id AS company_id, c.company_name,
         (SELECT count(*) FROM ms WHERE ms.company_id = c.id) AS total,
         (SELECT count(*) FROM ms WHERE ms.company_id = c.id AND status = 'delivered') AS delivered,
         (SELECT count(*) FROM ms WHERE ms.company_id = c.id AND status = 'in_transit') AS in_transit,
         (SELECT count(*) FROM ms WHERE ms.company_id = c.id AND status = 'pending') AS pending,
         (SELECT count(*) FROM ms WHERE ms.company_id = c.id AND delivered_at <= estimated_arrival) AS on_time,
         (SELECT sum(total_value) FROM ms WHERE ms.company_id = c.id) AS value_sum,
         coalesce((SELECT sum(m.estimated_loss_value) FROM missing_products_log m JOIN shipments s ON s.id = m.shipment_id
                   WHERE s.company_id = c.id AND m.reported_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
                     AND m.reported_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'), 0) AS loss,
         (SELECT count(DISTINCT i.product_id) FROM shipment_items i JOIN ms ON ms.id = i.shipment_id WHERE ms.company_id = c.id) AS products_shipped,
         coalesce((SELECT sum(i.quantity) FROM shipment_items i JOIN ms ON ms.id = i.shipment_id WHERE ms.company_id = c.id), 0) AS quantity_shipped,
         (SELECT count(DISTINCT truck_id) FROM ms WHERE ms.company_id = c.id) AS trucks_utilized
  FROM companies c
)
SELECT company_id, company_name, 'December  2025' AS report_period,
       {'total': total, 'delivered': delivered, 'in_transit': in_transit, 'pending': pending,
        'on_time_delivery_rate': CASE WHEN delivered > 0 THEN
            CAST(CAST((20000 * CAST(on_time AS HUGEINT) + delivered) // (2 * delivered) AS DECIMAL(20, 0)) / 100 AS DECIMAL(10, 2)) END} AS shipments,
       {'total_shipment_value': CAST(coalesce(value_sum, 0) AS DECIMAL(25, 2)),
        'total_loss_value': CAST(loss AS DECIMAL(25, 2)),
        'loss_percentage': CASE WHEN value_sum <> 0 THEN
            CAST(CAST(sign(loss) * sign(value_sum) * ((20000 * abs(CAST(loss * 100 AS HUGEINT)) + abs(CAST(value_sum * 100 AS HUGEINT)))
                 // (2 * abs(CAST(value_sum * 100 AS HUGEINT)))) AS DECIMAL(20, 0)) / 100 AS DECIMAL(10, 2)) END} AS financials,
       {'total_products_shipped': products_shipped, 'total_quantity_shipped': CAST(quantity_shipped AS DECIMAL(20, 2))} AS products,
       trucks_utilized, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS generated_at
FROM f
