-- Plain yearly totals of the facts.
SELECT fy, count(*) AS actions, coalesce(sum(action_time), 0) / 60 AS hours,
    count(DISTINCT enquiry_reference) AS enquiries, count(DISTINCT client_reference) AS clients
FROM dated_facts
GROUP BY ALL
