WITH losses AS (
  SELECT l.id, l.shipment_id, lower(trim(coalesce(l.rfid_tag, (SELECT min(i.rfid_tag) FROM shipment_items i WHERE i.id = l.shipment_item_id)), ' ')) AS tag
  FROM missing_products_log l WHERE l.resolution_status IN ('open', 'investigating')
),
seen AS (
  SELECT lower(trim(rfid_tag, ' ')) AS tag, scan_timestamp, destination_id, count(*) OVER same_tag AS sightings,
    row_number() OVER (same_tag ORDER BY scan_timestamp DESC NULLS LAST, id DESC) AS place
  FROM rfid_scans WHERE trim(rfid_tag, ' ') <> '' WINDOW same_tag AS (PARTITION BY lower(trim(rfid_tag, ' ')))
)
SELECT l.id AS loss_id, l.shipment_id, coalesce(seen.sightings, 0) AS sightings, seen.scan_timestamp AS last_seen_at,
  seen.destination_id AS last_site_id,
  CASE WHEN seen.tag IS NOT NULL AND s.id IS NOT NULL THEN seen.destination_id IS DISTINCT FROM s.destination_id END AS astray
FROM losses l LEFT JOIN seen ON seen.tag = l.tag AND seen.place = 1 LEFT JOIN shipments s ON s.id = l.shipment_id
