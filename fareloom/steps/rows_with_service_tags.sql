SELECT r.*, if(t.mailing_name IS NULL, '', 'email') AS utm_source,
       if(t.mailing_name IS NULL, '', 'booking') AS utm_medium
FROM {{rows_by_date}} r LEFT JOIN transactional_mailings t USING (mailing_name)
