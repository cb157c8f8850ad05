SELECT staff_site, (quarter(action_date) - 1)::INT AS quarter, count(*) AS total_actions,
    count(*) / sum(count(*)) OVER () AS pct_of_total_actions, count(*) / 6 AS actions_per_month
FROM fact_actions
WHERE action_type IN ('Advice', 'Telephone', 'Email') AND month(action_date) BETWEEN 4 AND 9
GROUP BY staff_site, quarter
