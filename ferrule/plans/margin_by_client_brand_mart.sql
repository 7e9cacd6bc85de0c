-- Follows the common table expressions of accepted_feeds.sql.
, -- every sale paired with every purchase of its product
pairs AS (
    SELECT c.client_id, c.client_code, c.client_name, c.region, c.segment, p.brand,
        s.amount AS sale_amount, b.amount AS purchase_amount
    FROM fact_sales s
    JOIN dim_clients c ON c.client_id = s.client_id
    JOIN fact_purchases b ON b.product_id = s.product_id
    JOIN dim_products p ON p.product_id = s.product_id
),
sums AS (
    SELECT client_id, client_code, client_name, region, segment, brand,
        sum(sale_amount) AS s, sum(purchase_amount) AS p, sum(sale_amount - purchase_amount) AS m
    FROM pairs
    GROUP BY client_id, client_code, client_name, region, segment, brand
)
SELECT client_id, client_code, client_name, region, segment, brand,
    coalesce(s, 0) AS total_sales_amount, coalesce(p, 0) AS total_purchase_amount, coalesce(m, 0) AS total_margin,
    CASE WHEN s IS NULL OR s <= 0 THEN 0.0
         WHEN p IS NULL THEN NULL
         ELSE CAST(s - p AS DOUBLE) / CAST(s AS DOUBLE) END AS avg_margin_per_sale,
    TIMESTAMP '2024-03-18 12:00:00' AS load_dttm
FROM sums
