-- The facts that have a date, with their financial year and month.
SELECT *, year(action_date - INTERVAL 3 MONTH)::INT AS fy,
    date_trunc('month', action_date)::DATE AS month_start
FROM fact_actions
WHERE action_date IS NOT NULL
