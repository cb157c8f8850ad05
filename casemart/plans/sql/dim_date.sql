-- Every day of the April-to-March years that the action, opening and closing dates span.
WITH years AS (
    SELECT year(unnest([action_date, case_date, case_closed_at]) - INTERVAL 3 MONTH) AS fy
    FROM live_interactions
), days AS (
    SELECT unnest(generate_series(
        make_date(min(fy), 4, 1), make_date(max(fy) + 1, 3, 31), INTERVAL 1 DAY
    ))::DATE AS date
    FROM years
)
SELECT date, year(date - INTERVAL 3 MONTH)::INT AS fy,
    printf('%d/%02d', fy, (fy + 1) % 100) AS fy_label,
    month(date - INTERVAL 3 MONTH)::INT AS fy_month_no, strftime(date, '%b') AS month,
    quarter(date - INTERVAL 3 MONTH)::INT AS quarter,
    ((date - make_date(fy, 4, 1)) // 7 + 1)::INT AS week
FROM days
