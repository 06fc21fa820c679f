-- The rows of the split report, typed like the records of a file.
WITH records AS (
    SELECT [replace(coalesce(e, ''), chr(10), '') FOR e IN fields] AS f
    FROM (SELECT [*COLUMNS(*)] AS fields FROM mailing_report)
)
SELECT * FROM {{typed_records}}
