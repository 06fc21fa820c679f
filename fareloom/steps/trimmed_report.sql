SELECT report_date, report_message_name, report_subject, report_message_link, report_revenue,
       sent, delivered, opened, clicked, unsubscribed, report_start_date, channel, campaign, category, mailing_id
FROM mailing_report
