-- Per pinged shipment: ordered points and journey figures.
SELECT g.shipment_id, s.shipment_number,
       list({'latitude': g.latitude, 'longitude': g.longitude, 'speed': g.speed, 'heading': g.heading,
             'timestamp': g."timestamp", 'altitude': g.altitude} ORDER BY g."timestamp" ASC NULLS LAST, g.id ASC) AS route_points,
       min(g."timestamp") AS journey_start, max(g."timestamp") AS journey_end,
       (epoch_us(max(g."timestamp")) - epoch_us(min(g."timestamp"))) / 3600000000.0 AS duration_hours,
       count(*) AS total_gps_points, avg(CAST(g.speed AS DOUBLE)) AS avg_speed_kmh, max(g.speed) AS max_speed_kmh
FROM gps_tracking g JOIN shipments s ON s.id = g.shipment_id
GROUP BY g.shipment_id, s.shipment_number
