-- Per UTC creation date and company: counts by status, value, punctuality of delivered shipments.
SELECT CAST(timezone('UTC', s.created_at) AS DATE) AS shipment_date, s.company_id, c.company_name,
       count(*) AS total_shipments,
       count(*) FILTER (WHERE s.status = 'delivered') AS delivered_count,
       count(*) FILTER (WHERE s.status = 'partially_delivered') AS partially_delivered_count,
       count(*) FILTER (WHERE s.status = 'in_transit') AS in_transit_count,
       count(*) FILTER (WHERE s.status = 'pending') AS pending_count,
       sum(s.total_value) AS total_shipment_value,
       avg(s.total_value) AS avg_shipment_value,
       count(*) FILTER (WHERE s.status = 'delivered' AND s.delivered_at <= s.estimated_arrival) AS on_time_deliveries,
       count(*) FILTER (WHERE s.status = 'delivered' AND s.delivered_at > s.estimated_arrival) AS delayed_deliveries
FROM shipments s JOIN companies c ON c.id = s.company_id
GROUP BY 1, 2, 3
