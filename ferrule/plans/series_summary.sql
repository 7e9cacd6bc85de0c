-- Samples as series: labels text {name="value",...} parsed into its (key, value)
-- entries sorted by key, so label order does not matter; values unescape
-- \\, \" and \n. Identical rows count once; times are UTC.
WITH parsed AS (
    SELECT metric, timezone('UTC', ts) AS ts, value,
        regexp_extract_all(labels, '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"', 1) AS names,
        list_transform(regexp_extract_all(labels, '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"', 2),
            lambda x: replace(replace(replace(replace(x, '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\')) AS vals
    FROM metric_samples
),
samples AS (
    SELECT DISTINCT metric,
        list_sort(list_transform(range(1, len(names) + 1), lambda i: {'key': names[i], 'value': vals[i]})) AS lkey,
        ts, value
    FROM parsed
),
recent AS (
    SELECT * FROM samples
    WHERE ts > (SELECT max(ts) FROM samples) - INTERVAL 15 MINUTE AND ts <= (SELECT max(ts) FROM samples)
)
SELECT metric, map_from_entries(lkey) AS labels, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, arg_max(value, ts) AS last_value, count(*) AS samples
FROM recent
GROUP BY metric, lkey
