-- Follows the common table expressions of accepted_feeds.sql.
, tuples AS (
    SELECT 'clients' AS dimension, client_code AS code, count(*) AS n FROM dim_clients
    GROUP BY client_code, client_name, region, segment, email
    UNION ALL
    SELECT 'products', product_code, count(*) FROM dim_products
    GROUP BY product_code, product_name, category, brand, analog_eu_brand, technical_params, country_of_prod
    UNION ALL
    SELECT 'warehouses', warehouse_code, count(*) FROM dim_warehouses
    GROUP BY warehouse_code, warehouse_name, city, country, warehouse_type
    UNION ALL
    SELECT 'suppliers', supplier_code, count(*) FROM dim_suppliers
    GROUP BY supplier_code, supplier_name, country, city
)
SELECT dimension, code, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS variants
FROM tuples
GROUP BY dimension, code
HAVING sum(n) >= 2
