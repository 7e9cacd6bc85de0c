-- Follows the common table expressions of accepted_feeds.sql.
, unmatched AS (
    SELECT 'client' AS code_kind, client_code AS code, amount FROM raw_sales s
    WHERE NOT EXISTS (SELECT 1 FROM dim_clients c WHERE c.client_code = s.client_code)
    UNION ALL
    SELECT 'product', product_code, amount FROM raw_sales s
    WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_code = s.product_code)
    UNION ALL
    SELECT 'warehouse', warehouse_code, amount FROM raw_sales s
    WHERE NOT EXISTS (SELECT 1 FROM dim_warehouses w WHERE w.warehouse_code = s.warehouse_code)
    UNION ALL
    SELECT 'date', strftime(doc_date, '%Y-%m-%d'), amount FROM raw_sales s
    WHERE doc_date IS NULL OR doc_date NOT IN (SELECT date_id FROM dim_date)
)
SELECT code_kind, code, count(*) AS lines, sum(amount) AS amount
FROM unmatched
GROUP BY code_kind, code
