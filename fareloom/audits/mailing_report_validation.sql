WITH parsed AS (
    SELECT *, [
        if(regexp_full_match(e, '-?\d{1,12}(\.\d+)?'), try_cast(e AS DECIMAL(38, 25)), NULL) FOR e IN counter_texts
    ] AS numbers
    FROM {{report_rows}}
),
flagged AS (
    SELECT mailing_id, report_date IS NULL AS bad_date, start_text <> '' AND started_at IS NULL AS bad_start,
           report_date < started_at::DATE AS before_start,
           list_bool_or([counter_texts[i] <> '' AND numbers[i] IS NULL FOR i IN [1, 2, 3, 4, 5]]) AS bad_counter,
           list_bool_or([n <> floor(n) FOR n IN numbers]) AS fractional_counter,
           list_min(numbers) < 0 AS negative_counter, numbers[2] > numbers[1] AS over_delivered,
           coalesce(mailing_name, '') = '' AS no_name,
           count(*) OVER (PARTITION BY coalesce(date_text, ''), mailing_id, variant_num) > 1 AS repeated_key
    FROM parsed
)
SELECT mailing_id, issue, count(*) AS row_count
FROM (UNPIVOT flagged ON COLUMNS(* EXCLUDE (mailing_id)) INTO NAME issue VALUE is_found)
WHERE is_found GROUP BY ALL
