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
-- latest sample of each series with ts in (t - 5 min, t], by brute force over grid x samples
grid_values AS (
    SELECT s.metric, s.lkey, g.t, arg_max(s.value, s.ts) AS value, max(s.ts) AS sample_ts
    FROM grid g
    JOIN samples s ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t
    WHERE s.metric = 'nginx_connections_current'
    GROUP BY s.metric, s.lkey, g.t
)
-- sum per t over the series' own values of the by labels (state); an absent label is left out of the group
SELECT t, map_from_entries(list_filter(lkey, lambda e: e.key IN ('state'))) AS "group", sum(value) AS value
FROM grid_values
GROUP BY t, list_filter(lkey, lambda e: e.key IN ('state'))
