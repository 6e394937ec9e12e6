-- Shared head: audited files (qualifying paths per scan root) with their parsed names.
WITH RECURSIVE listed AS (
    SELECT r.root_id, f.path, regexp_extract(f.path, '[^/]*$') AS file_name, f.size_bytes
    FROM landed_files f
    JOIN scan_roots r ON starts_with(f.path, r.prefix)
    WHERE regexp_extract(f.path, '[^/]*$') LIKE '%tab'
      AND len(string_split(f.path, '/')) >= 2
      AND string_split(f.path, '/')[-2] = 'processed'
),
stems AS (
    SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM listed
),
keyed AS (
    SELECT *,
        (length(stem) - length(replace(stem, '-', ''))) = 2 AS chunked
    FROM stems
),
parsed AS (
    SELECT root_id, path, file_name, size_bytes,
        CASE WHEN chunked THEN 'Y' ELSE 'N' END AS chunk_flag,
        CASE WHEN chunked THEN TRY_CAST(regexp_extract(stem, '-([^-]*)$', 1) AS INTEGER) ELSE 0 END AS chunk_index,
        CASE WHEN chunked THEN regexp_replace(stem, '-[^-]*$', '') ELSE stem END AS load_key
    FROM keyed
),
named AS (
    SELECT *,
        regexp_extract(load_key, '^([^_]*)_([^_]*)_(.*)_([^_]*)$', 1) AS company,
        regexp_extract(load_key, '^([^_]*)_([^_]*)_(.*)_([^_]*)$', 2) AS feed,
        regexp_extract(load_key, '^([^_]*)_([^_]*)_(.*)_([^_]*)$', 3) AS trailer_id,
        TRY_CAST(regexp_extract(regexp_extract(load_key, '^([^_]*)_([^_]*)_(.*)_([^_]*)$', 4), '^([0-9]+)-', 1) AS INTEGER) AS run_date,
        regexp_extract(regexp_extract(load_key, '^([^_]*)_([^_]*)_(.*)_([^_]*)$', 4), '-(.*)$', 1) AS run_time
    FROM parsed
),
totals AS (
    SELECT *, sum(size_bytes) OVER (PARTITION BY load_key) AS total_size FROM named
),
loads AS (
    SELECT company, feed, trailer_id, load_key, min(run_date) AS run_date, min(run_time) AS run_time,
        min(total_size) AS total_size
    FROM totals GROUP BY company, feed, trailer_id, load_key
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY company, feed, trailer_id ORDER BY run_date, run_time, load_key) AS rn
    FROM loads
),
fold AS (
    SELECT company, feed, trailer_id, rn, load_key, run_date, total_size,
        CAST(0 AS BIGINT) AS base_size, false AS partial, false AS duplicate,
        total_size AS base_after, run_date AS last_ok_after
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.company, o.feed, o.trailer_id, o.rn, o.load_key, o.run_date, o.total_size,
        f.base_after AS base_size,
        (f.base_after <> 0 AND o.total_size > 0 AND 110 * o.total_size < 100 * f.base_after) AS partial,
        coalesce(o.run_date = f.last_ok_after, false) AS duplicate,
        CASE WHEN (f.base_after <> 0 AND o.total_size > 0 AND 110 * o.total_size < 100 * f.base_after)
             THEN f.base_after ELSE o.total_size END AS base_after,
        CASE WHEN (f.base_after <> 0 AND o.total_size > 0 AND 110 * o.total_size < 100 * f.base_after)
             THEN f.last_ok_after ELSE o.run_date END AS last_ok_after
    FROM fold f
    JOIN ordered o ON o.company = f.company AND o.feed = f.feed AND o.trailer_id = f.trailer_id AND o.rn = f.rn + 1
),
verdicts AS (
    SELECT load_key, company, feed, trailer_id, total_size, base_size, partial, duplicate,
        CASE WHEN total_size = 0 THEN CAST(0 AS DECIMAL(12, 2))
             ELSE CAST(
                CAST(sign((total_size - base_size) * 10000)
                     * ((abs(CAST(total_size - base_size AS HUGEINT) * 10000) * 2 + total_size) // (2 * total_size))
                     AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2))
             AS DECIMAL(12, 2)) END AS size_diff_pct
    FROM fold
),
audited AS (
    SELECT t.*, v.base_size, v.size_diff_pct, v.partial, v.duplicate,
        CASE WHEN v.duplicate THEN 'Duplicate' WHEN v.partial THEN 'Partial' ELSE 'EOD' END AS load_class,
        coalesce(
            strptime(CAST(t.run_date AS VARCHAR), '%Y%m%d')
            < make_timestamp(
                CAST(split_part(r.cutoff, '/', 3) AS BIGINT), CAST(split_part(r.cutoff, '/', 1) AS BIGINT),
                CAST(split_part(r.cutoff, '/', 2) AS BIGINT), 0, 0, 0),
            false) AS include_flag
    FROM totals t
    JOIN verdicts v USING (load_key)
    JOIN scan_roots r USING (root_id)
)
