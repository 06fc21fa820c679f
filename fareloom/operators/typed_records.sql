-- The rows of `records`, whose fields are `f`, typed; `is_sound` tells whether their values can be loaded.
WITH parsed AS (
    SELECT *, [replace(e, chr(13), '') FOR e IN f] AS texts,
           [round_even(coalesce(try_cast(e AS DECIMAL(38, 20)), 0), 0)::BIGINT FOR e IN f[6:10]] AS counts,
           if(regexp_full_match(f[1], '\d\d?\.\d\d?\.\d{4}'), try_strptime(f[1], '%d.%m.%Y'), NULL)::DATE AS date,
           if(regexp_full_match(f[11], '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?'), try_strptime(f[11], '%d.%m.%Y %H:%M'), NULL)
               AS started_at
    FROM records
)
SELECT * EXCLUDE (f, texts, counts, started_at), f[2] AS raw_name, texts[2] AS mailing_name,
       counts[1] AS send, counts[2] AS delivered, counts[3] AS opened, counts[4] AS clicked, counts[5] AS unsubscribed,
       coalesce(strftime(started_at, '%Y-%m-%d %H:%M'), '') AS start_date,
       texts[12] AS channel, texts[13] AS campaign, texts[14] AS category, texts[15] AS mailing_id,
       texts[37] AS variant_num,
       date IS NOT NULL AND (f[11] = '' OR started_at IS NOT NULL)
           AND list_bool_and([regexp_full_match(e, '(-?\d{1,12}(\.\d+)?)?') FOR e IN f[6:10]]) AS is_sound
FROM parsed
