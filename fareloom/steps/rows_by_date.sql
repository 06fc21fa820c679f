SELECT mailing_name, report_date, mailing_id, send FROM {{report_rows}} ORDER BY report_date NULLS LAST
