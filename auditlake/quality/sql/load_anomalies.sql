WITH loads AS (
    SELECT *, CASE WHEN load_timestamp NOT LIKE '0000%'
        AND regexp_full_match(load_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN epoch_us(try_cast(load_timestamp AS TIMESTAMP)) END AS micros
    FROM (FROM site_load_log UNION BY NAME FROM load_log)
), spaced AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY site_id, source, micros IS NULL ORDER BY micros, batch_id) AS gap
    FROM loads
), compared AS (
    SELECT *,
        CASE WHEN count(gap) OVER recent >= 5 THEN median(gap) OVER recent END AS usual_gap,
        CASE WHEN count(micros) OVER recent >= 5 THEN median(rows_received) OVER recent END AS usual_rows
    FROM spaced
    WINDOW recent AS (
        PARTITION BY site_id, source, micros IS NULL ORDER BY micros, batch_id ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING
    )
)
SELECT site_id, batch_id, source, load_timestamp, rows_received,
    gap / 1e6 AS gap_seconds, usual_gap / 1e6 AS usual_gap_seconds, usual_rows,
    (gap > usual_gap * 1.5) IS TRUE AS is_late,
    (gap < usual_gap / 2) IS TRUE AS is_repeated,
    (rows_received = 0) IS TRUE AS is_empty,
    (rows_received <> 0 AND (rows_received < usual_rows / 2 OR rows_received > usual_rows * 1.5)) IS TRUE
        AS is_unusual_size
FROM compared WHERE is_late OR is_repeated OR is_empty OR is_unusual_size
