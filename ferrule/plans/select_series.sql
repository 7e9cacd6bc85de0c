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
)
-- node_filesystem_avail_bytes with mountpoint = '/' and fstype not wholly matching tmpfs|aufs;
-- a missing label counts as ''
SELECT metric, map_from_entries(lkey) AS labels, ts, value
FROM samples
WHERE metric = 'node_filesystem_avail_bytes'
    AND coalesce(list_extract(list_transform(list_filter(lkey, lambda e: e.key = 'mountpoint'), lambda e: e.value), 1), '') = '/'
    AND NOT regexp_full_match(coalesce(list_extract(list_transform(list_filter(lkey, lambda e: e.key = 'fstype'), lambda e: e.value), 1), ''), 'tmpfs|aufs')
