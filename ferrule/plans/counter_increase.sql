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
    JOIN samples s ON s.ts > g.t - INTERVAL 10 MINUTE AND s.ts <= g.t
    
),
-- growth adds back the value before every drop (a counter reset)
stats AS (
    SELECT metric, lkey, t, count(*) AS n,
        arg_min(value, ts) AS first_v, arg_max(value, ts) AS last_v,
        epoch_us(min(ts)) AS first_us, epoch_us(max(ts)) AS last_us, epoch_us(t) AS t_us,
        coalesce(sum(prev_value) FILTER (WHERE value < prev_value), 0) AS resets
    FROM in_range
    GROUP BY metric, lkey, t
    HAVING count(*) >= 2
),
shape AS (
    -- times in whole microseconds, differences in seconds
    SELECT *, last_v - first_v + resets AS growth, (last_us - first_us) / 1e6 AS sampled,
        (last_us - first_us) / 1e6 / (n - 1) AS gap,
        (first_us - (t_us - 600000000)) / 1e6 AS to_start, (t_us - last_us) / 1e6 AS to_end
    FROM stats
),
edges AS (
    SELECT *,
        CASE WHEN to_start < 1.1 * gap THEN to_start ELSE gap / 2 END AS start_raw,
        CASE WHEN to_end < 1.1 * gap THEN to_end ELSE gap / 2 END AS end_ext
    FROM shape
),
increase AS (
    SELECT metric, lkey, t,
        growth * (sampled
            + CASE WHEN growth > 0 AND first_v >= 0 AND sampled * first_v / growth < start_raw
                   THEN sampled * first_v / growth ELSE start_raw END
            + end_ext) / sampled AS increase
    FROM edges
)
SELECT metric, map_from_entries(lkey) AS labels, t, increase AS value
FROM increase
