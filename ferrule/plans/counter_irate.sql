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
-- evaluation grid: every 15 s from 2024-03-18 00:00:00 UTC to the latest sample
grid AS (
    SELECT t FROM generate_series(TIMESTAMP '2024-03-18 00:00:00', (SELECT max(ts) FROM samples), INTERVAL 15 SECOND) AS g(t)
),
-- every sample of a series inside (t - range, t], by brute force over grid x samples
in_range AS (
    SELECT s.metric, s.lkey, g.t, s.ts, s.value,
        lag(s.value) OVER (PARTITION BY s.metric, s.lkey, g.t ORDER BY s.ts) AS prev_value,
        lag(s.ts) OVER (PARTITION BY s.metric, s.lkey, g.t ORDER BY s.ts) AS prev_ts,
        row_number() OVER (PARTITION BY s.metric, s.lkey, g.t ORDER BY s.ts DESC) AS from_last
    FROM grid g
    JOIN samples s ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t
    
)
-- slope of the last two samples; after a drop the last value alone is the growth
SELECT metric, map_from_entries(lkey) AS labels, t,
    CASE WHEN value < prev_value THEN value ELSE value - prev_value END / ((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) AS value
FROM in_range
WHERE from_last = 1 AND prev_ts IS NOT NULL
