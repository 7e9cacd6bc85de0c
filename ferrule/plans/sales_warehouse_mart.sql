-- Follows the common table expressions of accepted_feeds.sql.
SELECT f.date_id, d.year, d.month, w.warehouse_code, w.warehouse_name, w.city, w.country,
    sum(f.quantity) AS total_quantity, sum(f.amount) AS total_amount, count(*) AS total_orders,
    TIMESTAMP '2024-03-18 12:00:00' AS load_dttm
FROM fact_sales f
JOIN dim_date d ON d.date_id = f.date_id
JOIN dim_warehouses w ON w.warehouse_id = f.warehouse_id
GROUP BY f.date_id, d.year, d.month, w.warehouse_code, w.warehouse_name, w.city, w.country
