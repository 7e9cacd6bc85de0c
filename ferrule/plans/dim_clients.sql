-- Follows the common table expressions of accepted_feeds.sql.
SELECT client_id, client_code, client_name, region, segment, email, DATE '2024-03-18' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current, TIMESTAMP '2024-03-18 12:00:00' AS load_dttm
FROM dim_clients
