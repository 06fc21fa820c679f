SELECT mailing_id, report_date,
       if(regexp_full_match(report_date, '\d\d?\.\d\d?\.\d{4}'), try_strptime(report_date, '%d.%m.%Y'), NULL)::DATE
           AS date
FROM mailing_report
