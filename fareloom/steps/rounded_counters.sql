SELECT mailing_id, counter, written,
       if(
           regexp_full_match(written, '-?\d{1,12}(\.\d+)?'), round_even(try_cast(written AS DECIMAL(38, 20)), 0), 0
       )::BIGINT AS rounded
FROM mailing_report UNPIVOT INCLUDE NULLS (written FOR counter IN (sent, delivered, opened, clicked, unsubscribed))
