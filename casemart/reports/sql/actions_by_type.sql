SELECT fy, action_type, count(*) AS total_actions, count(*) / max(actions) AS pct_actions_by_type,
    coalesce(sum(action_time), 0) / 60 AS total_action_hours
FROM dated_facts
JOIN work_of_each_year USING (fy)
GROUP BY ALL
