-- The typed records of full width in the report files that have the right header.
WITH records AS (SELECT file_id, f FROM {{file_records}} WHERE header_ok AND record_no > 0 AND len(f) = 37)
SELECT * FROM {{typed_records}}
