SELECT mailing_id, report_start_date,
       if(
           regexp_full_match(report_start_date, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?'),
           coalesce(strftime(try_strptime(report_start_date, '%d.%m.%Y %H:%M'), '%Y-%m-%d %H:%M'), ''), ''
       ) AS start_date
FROM mailing_report
