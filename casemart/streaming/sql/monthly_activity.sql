-- The monthly totals once every contact has arrived.
SELECT date_trunc('month', action_date)::DATE AS month_start, count(*) AS total_actions,
    coalesce(sum(action_duration_mins), 0)::BIGINT AS total_minutes,
    count(DISTINCT client_id) AS total_clients_served, count(DISTINCT case_id) AS total_enquiries
FROM live_interactions
GROUP BY ALL
