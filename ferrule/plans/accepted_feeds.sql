-- Load rules of the six warehouse feeds (a file with one bad cell is rejected whole), one row per checked column:
-- kind (text, date, decimal), max_len for text, not_null, and the integer
-- digits a decimal(p,4) column allows (p - 4).
WITH rules(feed, column_name, kind, max_len, not_null, int_digits) AS (
    VALUES
        ('feed_sales', 'doc_id', 'text', 100, false, NULL),
        ('feed_sales', 'doc_date', 'date', NULL, false, NULL),
        ('feed_sales', 'client_code', 'text', 100, false, NULL),
        ('feed_sales', 'product_code', 'text', 100, false, NULL),
        ('feed_sales', 'warehouse_code', 'text', 100, false, NULL),
        ('feed_sales', 'quantity', 'decimal', NULL, false, 11),
        ('feed_sales', 'price', 'decimal', NULL, false, 11),
        ('feed_sales', 'amount', 'decimal', NULL, false, 14),
        ('feed_purchases', 'doc_date', 'date', NULL, false, NULL),
        ('feed_purchases', 'quantity', 'decimal', NULL, false, 11),
        ('feed_purchases', 'price', 'decimal', NULL, false, 11),
        ('feed_purchases', 'amount', 'decimal', NULL, false, 18),
        ('feed_clients', 'client_code', 'text', 100, false, NULL),
        ('feed_products', 'product_code', 'text', 100, true, NULL),
        ('feed_warehouses', 'warehouse_code', 'text', 100, false, NULL),
        ('feed_suppliers', 'supplier_code', 'text', NULL, true, NULL)
),
cells AS (
    SELECT 'feed_sales' AS feed, file_name, line_no, column_name, value
    FROM feed_sales UNPIVOT INCLUDE NULLS (value FOR column_name IN (doc_id, doc_date, client_code, client_name, product_code, product_name, warehouse_code, quantity, price, amount))
    UNION ALL
    SELECT 'feed_purchases' AS feed, file_name, line_no, column_name, value
    FROM feed_purchases UNPIVOT INCLUDE NULLS (value FOR column_name IN (purchase_doc, doc_date, supplier_code, product_code, warehouse_code, quantity, price, amount))
    UNION ALL
    SELECT 'feed_clients' AS feed, file_name, line_no, column_name, value
    FROM feed_clients UNPIVOT INCLUDE NULLS (value FOR column_name IN (client_code, client_name, region, segment, email))
    UNION ALL
    SELECT 'feed_products' AS feed, file_name, line_no, column_name, value
    FROM feed_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_code, product_name, category, brand, analog_eu_brand, technical_params, country_of_prod))
    UNION ALL
    SELECT 'feed_warehouses' AS feed, file_name, line_no, column_name, value
    FROM feed_warehouses UNPIVOT INCLUDE NULLS (value FOR column_name IN (warehouse_code, warehouse_name, city, country, warehouse_type))
    UNION ALL
    SELECT 'feed_suppliers' AS feed, file_name, line_no, column_name, value
    FROM feed_suppliers UNPIVOT INCLUDE NULLS (value FOR column_name IN (supplier_code, supplier_name, country, city))
),
checked AS (
    SELECT c.feed, c.file_name, c.line_no, c.column_name, c.value,
        CASE
            WHEN r.not_null AND c.value IS NULL THEN 'null'
            WHEN r.kind = 'text' AND length(c.value) > r.max_len THEN 'too_long'
            WHEN r.kind = 'date' AND c.value IS NOT NULL
                AND NOT (regexp_full_match(c.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_strptime(c.value, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
            WHEN r.kind = 'decimal' AND c.value IS NOT NULL
                AND NOT regexp_full_match(c.value, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'bad_number'
            -- integer digits after rounding to four places, half away from zero
            WHEN r.kind = 'decimal' AND c.value IS NOT NULL
                AND (length(ltrim(regexp_extract(c.value, '([0-9]+)', 1), '0')) > r.int_digits
                     OR (length(ltrim(regexp_extract(c.value, '([0-9]+)', 1), '0')) = r.int_digits
                         AND regexp_full_match(ltrim(regexp_extract(c.value, '([0-9]+)', 1), '0'), '9+')
                         AND regexp_matches(regexp_extract(c.value, '\.([0-9]+)', 1), '^9999[5-9]'))) THEN 'overflow'
        END AS reason
    FROM cells c
    JOIN rules r ON r.feed = c.feed AND r.column_name = c.column_name
),
bad AS (
    SELECT * FROM checked WHERE reason IS NOT NULL
),
bad_files AS (
    SELECT DISTINCT feed, file_name FROM bad
),
raw_sales AS (
    SELECT doc_id, CAST(doc_date AS DATE) AS doc_date, client_code, product_code, warehouse_code,
        CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(15, 4)) AS quantity,
        CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(15, 4)) AS price,
        CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18, 4)) AS amount
    FROM feed_sales
    WHERE file_name NOT IN (SELECT file_name FROM bad_files WHERE feed = 'feed_sales')
),
raw_purchases AS (
    SELECT CAST(doc_date AS DATE) AS doc_date, supplier_code, product_code, warehouse_code,
        CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(15, 4)) AS quantity,
        CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DECIMAL(15, 4)) AS price,
        CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(22, 4)) AS amount
    FROM feed_purchases
    WHERE file_name NOT IN (SELECT file_name FROM bad_files WHERE feed = 'feed_purchases')
),
-- dimensions: ids number rows in code-point order of all attributes, NULLs last
dim_clients AS (
    SELECT row_number() OVER (ORDER BY client_code NULLS LAST, client_name NULLS LAST, region NULLS LAST,
            segment NULLS LAST, email NULLS LAST) AS client_id, *
    FROM (SELECT DISTINCT client_code, client_name, region, segment, email FROM feed_clients
          WHERE file_name NOT IN (SELECT file_name FROM bad_files WHERE feed = 'feed_clients'))
),
dim_products AS (
    SELECT row_number() OVER (ORDER BY product_code NULLS LAST, product_name NULLS LAST, category NULLS LAST,
            brand NULLS LAST, analog_eu_brand NULLS LAST, technical_params NULLS LAST, country_of_prod NULLS LAST) AS product_id,
        product_code, product_name, category, brand, analog_eu_brand, technical_params, country_of_prod
    FROM feed_products
    WHERE file_name NOT IN (SELECT file_name FROM bad_files WHERE feed = 'feed_products')
),
dim_warehouses AS (
    SELECT row_number() OVER (ORDER BY warehouse_code NULLS LAST, warehouse_name NULLS LAST, city NULLS LAST,
            country NULLS LAST, warehouse_type NULLS LAST) AS warehouse_id, *
    FROM (SELECT DISTINCT warehouse_code, warehouse_name, city, country, warehouse_type FROM feed_warehouses
          WHERE file_name NOT IN (SELECT file_name FROM bad_files WHERE feed = 'feed_warehouses'))
),
dim_suppliers AS (
    SELECT row_number() OVER (ORDER BY supplier_code NULLS LAST, supplier_name NULLS LAST, country NULLS LAST,
            city NULLS LAST) AS supplier_id, *
    FROM (SELECT DISTINCT supplier_code, supplier_name, country, city FROM feed_suppliers
          WHERE file_name NOT IN (SELECT file_name FROM bad_files WHERE feed = 'feed_suppliers'))
),
-- calendar of the run: 2023-01-01 to 2024-12-31
dim_date AS (
    SELECT CAST(day AS DATE) AS date_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS t(day)
),
fact_sales AS (
    SELECT CASE WHEN s.doc_date IN (SELECT date_id FROM dim_date) THEN s.doc_date ELSE DATE '9999-12-31' END AS date_id,
        c.client_id, p.product_id, w.warehouse_id, s.quantity, s.price, s.amount
    FROM raw_sales s
    LEFT JOIN dim_clients c ON c.client_code = s.client_code
    LEFT JOIN dim_products p ON p.product_code = s.product_code
    LEFT JOIN dim_warehouses w ON w.warehouse_code = s.warehouse_code
),
fact_purchases AS (
    SELECT r.doc_date AS purchase_date, s.supplier_id, p.product_id, w.warehouse_id, r.quantity, r.price, r.amount
    FROM raw_purchases r
    JOIN dim_suppliers s ON s.supplier_code = r.supplier_code
    JOIN dim_products p ON p.product_code = r.product_code
    JOIN dim_warehouses w ON w.warehouse_code = r.warehouse_code
)
