-- Global counter over creation requests in arrival order.
SELECT request_id,
       'SHP-' || strftime(timezone('UTC', received_at), '%Y%m%d') || '-' ||
       CASE WHEN length(CAST(n AS VARCHAR)) < 6 THEN lpad(CAST(n AS VARCHAR), 6, '0') ELSE CAST(n AS VARCHAR) END AS shipment_number
FROM (
  SELECT request_id, received_at, row_number() OVER (ORDER BY received_at, request_id) AS n
  FROM (SELECT DISTINCT request_id, received_at FROM api_requests WHERE method = 'POST' AND endpoint = '/api/shipments') r
) x
