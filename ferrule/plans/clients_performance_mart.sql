-- Follows the common table expressions of accepted_feeds.sql.
, sales AS (
    SELECT f.client_id, f.date_id, f.amount, p.brand
    FROM fact_sales f JOIN dim_products p ON p.product_id = f.product_id
)
SELECT c.client_id, c.client_code, c.client_name, c.region, c.segment,
    count(s.client_id) AS total_orders,
    min(s.date_id) AS first_order_date, max(s.date_id) AS last_order_date,
    coalesce(sum(s.amount), 0) AS lifetime_value,
    coalesce(sum(s.amount) FILTER (WHERE s.brand = 'ELMI'), 0) AS elmi_amount,
    coalesce(sum(s.amount) FILTER (WHERE s.brand <> 'ELMI'), 0) AS non_elmi_amount,
    CAST(max(s.date_id) - min(s.date_id) AS INTEGER) AS days_between_first_last,
    TIMESTAMP '2024-03-18 12:00:00' AS load_dttm
FROM dim_clients c
LEFT JOIN sales s ON s.client_id = c.client_id
GROUP BY c.client_id, c.client_code, c.client_name, c.region, c.segment
