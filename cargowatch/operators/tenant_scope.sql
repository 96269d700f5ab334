-- Entities of the owner with the smallest owner id: companies, their products and shipments.
WITH owned AS (SELECT id FROM companies WHERE owner_id = (SELECT min(owner_id) FROM companies))
SELECT 'company' AS entity, id FROM owned
UNION ALL SELECT 'product', p.id FROM products p WHERE p.company_id IN (SELECT id FROM owned)
UNION ALL SELECT 'shipment', s.id FROM shipments s WHERE s.company_id IN (SELECT id FROM owned)
