SELECT mailing_name, report_date, mailing_id, send, utm_campaign FROM {{report_rows}}
