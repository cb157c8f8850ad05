SELECT fy, field,
    (row_number() OVER (PARTITION BY fy, field ORDER BY count(*) DESC, clean))::INT AS position,
    clean AS agency, count(*) AS actions, count(DISTINCT client_reference) AS clients
FROM dated_facts UNPIVOT (raw FOR field IN (referral_agency, signpost_agency))
JOIN clean_agencies USING (field, raw)
WHERE clean NOT IN ('Missing entry', 'Invalid entry')
GROUP BY fy, field, clean
QUALIFY position <= 10
