SELECT enquiry_reference, enquiry_owner, enquiry_type,
    (latest_deadline_date < DATE '2026-06-30') IS TRUE AS deadline_passed,
    (DATE '2026-06-30' - last_action_date > 90) IS NOT FALSE AS gone_quiet,
    (DATE '2026-06-30' - last_action_date)::INT AS days_idle, last_action_info
FROM dim_enquiry
WHERE enquiry_closed_date IS NULL AND (deadline_passed OR gone_quiet)
