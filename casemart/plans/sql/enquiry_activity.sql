-- What the interactions of each case add up to.
SELECT case_id AS enquiry_reference,
    max(action_date) AS last_action_date,
    max(action_deadline_date) AS latest_deadline_date,
    sum(action_duration_mins)::BIGINT AS enquiry_time,
    first(action_notes ORDER BY action_date DESC NULLS LAST, action_notes DESC NULLS LAST)
        AS last_action_info
FROM live_interactions
GROUP BY ALL
