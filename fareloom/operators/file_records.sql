-- Each record of each report file with its fields `f`. Record 0 is the header.
WITH listed AS (
    SELECT file_id, regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS records
    FROM report_files
),
split AS (
    SELECT file_id, n - 1 AS record_no, [
        replace(if(starts_with(e, '"'), replace(e[2:-2], '""', '"'), e), chr(10), '')
        FOR e IN regexp_extract_all(record || ';', '((?:"[^"]*"|[^";])*);', 1)
    ] AS f
    FROM (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS n FROM listed)
)
SELECT *, len(first(f) OVER file)::INT AS header_width,
       first(f) OVER file = string_split(
           'ReportDate ReportMessageName ReportSubject ReportMessageLink ReportRevenue Sent Delivered Opened Clicked '
           || 'Unsubscribed ReportStartDate Channel Campaign Category MailingId ReportOrders ReportMessagesTotal '
           || 'ReportDeliveryRate ReportOpenRate ReportClickRate ReportCTOR ReportConversionRate ReportUnsubscribeRate '
           || 'ReportSpamRate ReportBounceRate ReportConversions ReportConversionsRevenue ReportAverageOrderValue '
           || 'ReportConversionRevenuePerRecipient ReportSpam ReportBounced ReportTemplate ReportFolder ReportTags '
           || 'ReportBrand ReportHeatMap ReportMailingVariantNum', ' '
       ) AS header_ok
FROM split WINDOW file AS (PARTITION BY file_id ORDER BY record_no)
