-- Every row of the split report, typed for analysis, with its campaign tag or ''.
WITH typed AS (
    SELECT *, [
        if(regexp_full_match(e, '-?\d{1,12}(\.\d+)?'), round_even(try_cast(e AS DECIMAL(38, 20)), 0), 0)::BIGINT
        FOR e IN [sent, delivered, opened, clicked, unsubscribed]
    ] AS counts
    FROM mailing_report
)
SELECT if(regexp_full_match(report_date, '\d\d?\.\d\d?\.\d{4}'), try_strptime(report_date, '%d.%m.%Y'), NULL)::DATE
           AS report_date,
       if(
           regexp_full_match(report_start_date, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?'),
           try_strptime(report_start_date, '%d.%m.%Y %H:%M'), NULL
       ) AS started_at,
       report_message_name AS mailing_name, coalesce(utm_campaign, '') AS utm_campaign,
       coalesce(channel, '') AS channel, coalesce(category, '') AS category, coalesce(mailing_id, '') AS mailing_id,
       coalesce(report_mailing_variant_num, '') AS variant_num,
       counts[1] AS send, counts[2] AS delivered, counts[3] AS opened, counts[4] AS clicked, counts[5] AS unsubscribed,
       typed.report_date AS date_text, report_start_date AS start_text,
       [sent, typed.delivered, typed.opened, typed.clicked, typed.unsubscribed] AS counter_texts
FROM typed LEFT JOIN campaign_map m ON m.mailing_name = report_message_name
