-- Line totals recomputed as quantity times unit price, rounded to cents.
SELECT id, CAST(round(quantity * unit_value, 2) AS DECIMAL(15, 2)) AS total_value FROM shipment_items
