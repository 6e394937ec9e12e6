WITH loc AS (
    SELECT *,
        regexp_extract(path, '/(current|previous)/', 1) AS gen,
        regexp_extract(path, '/(?:current|previous)/([^/]+)/', 1) AS folder
    FROM lake_lines
),
hdr AS (
    SELECT folder, gen, min(len(string_split(line, chr(9)))) AS w, max(len(string_split(line, chr(9)))) AS mw
    FROM loc WHERE line_no = 1 AND folder <> '' GROUP BY folder, gen
),
st AS (
    SELECT folder,
        max(CASE WHEN gen = 'current' THEN w END) AS cw, max(CASE WHEN gen = 'previous' THEN w END) AS pw,
        max(CASE WHEN gen = 'current' THEN mw END) AS cmw, max(CASE WHEN gen = 'previous' THEN mw END) AS pmw
    FROM hdr GROUP BY folder
),
ok AS (
    SELECT folder, cw, coalesce(cw IS NOT NULL AND pw IS NOT NULL AND cw = pw AND cw = cmw AND pw = pmw, false) AS ok
    FROM st
),
tuples AS (
    SELECT l.folder, l.gen,
        list_transform(range(1, o.cw + 1),
            lambda i: CASE WHEN string_split(l.line, chr(9))[i] = '\N' THEN NULL ELSE string_split(l.line, chr(9))[i] END) AS r
    FROM loc l JOIN ok o USING (folder)
    WHERE o.ok AND l.line_no <> 1
),
g AS (
    SELECT folder, r, max(CASE WHEN gen = 'current' THEN 1 ELSE 0 END) AS c, max(CASE WHEN gen = 'previous' THEN 1 ELSE 0 END) AS p
    FROM tuples GROUP BY folder, r
),
cnt AS (
    SELECT folder, count(*) FILTER (WHERE c = 1 AND p = 0) AS cvp, count(*) FILTER (WHERE p = 1 AND c = 0) AS pvc
    FROM g GROUP BY folder
)
SELECT 'curr_' || replace(folder, '-', '_') AS curr_table,
    'prev_' || replace(folder, '-', '_') AS prev_table,
    CASE WHEN ok THEN coalesce(cvp, 0) END AS curr_vs_prev,
    CASE WHEN ok THEN coalesce(pvc, 0) END AS prev_vs_curr,
    CASE WHEN NOT ok THEN 'Failed' WHEN coalesce(cvp, 0) = 0 AND coalesce(pvc, 0) = 0 THEN 'Matching' ELSE 'Not-Matching' END AS status
FROM ok LEFT JOIN cnt USING (folder)
