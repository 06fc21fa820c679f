-- Each export line with its cleaned text and its fields `f`.
SELECT *, replace(replace(trim(line_text, ' ' || chr(9) || chr(13)), '\s*', ''), chr(13), '') AS cleaned,
       list_transform(
           string_split(cleaned, chr(9)),
           lambda e, i: CASE i WHEN 16 THEN replace(e, '"', '') WHEN 25 THEN replace(e, '\', '') ELSE e END
       ) AS f
FROM visit_export
