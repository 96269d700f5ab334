-- Delivered or cancelled shipments delivered before 2025-07-01 UTC, and their lines.
SELECT (SELECT count(*) FROM shipments WHERE status IN ('delivered', 'cancelled')
          AND delivered_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') AS shipments_archived,
       (SELECT count(*) FROM shipment_items i WHERE i.shipment_id IN (SELECT id FROM shipments WHERE status IN ('delivered', 'cancelled')
          AND delivered_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')) AS items_archived,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS cutoff_date
