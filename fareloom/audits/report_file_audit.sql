WITH shapes AS (
    SELECT file_id, header_ok, header_width, count(*) - 1 AS record_count,
           count(*) FILTER (len(f) <> header_width) AS wrong_width
    FROM {{file_records}} GROUP BY ALL
),
contents AS (
    SELECT file_id, count(*) FILTER (NOT is_sound) AS unsound,
           min(date) FILTER (is_sound) AS first_date, max(date) FILTER (is_sound) AS last_date
    FROM {{typed_file_records}} GROUP BY ALL
)
SELECT file_id, coalesce(header_ok, false) AS header_ok, coalesce(header_width, 0) AS header_width,
       coalesce(record_count, 0) AS record_count, coalesce(wrong_width, 0) AS wrong_width,
       if(shapes.header_ok, coalesce(unsound, 0), NULL) AS bad_values, first_date, last_date
FROM report_files LEFT JOIN shapes USING (file_id) LEFT JOIN contents USING (file_id)
