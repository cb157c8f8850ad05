WITH weeks AS (
    SELECT date_trunc('week', action_date)::DATE AS week_start, count(*) AS total_actions
    FROM dated_facts
    GROUP BY ALL
), days AS (
    SELECT week_start, week_start + unnest(range(7))::INT AS day FROM weeks
), moved AS (
    SELECT week_start, (day - INTERVAL 1 YEAR)::DATE AS action_date FROM days
    UNION
    SELECT week_start, last_day(day - INTERVAL 1 YEAR) FROM days
    WHERE strftime(day, '%m-%d') = '02-28' AND day > week_start
), earlier AS (
    SELECT week_start, count(*) AS actions FROM moved JOIN fact_actions USING (action_date) GROUP BY ALL
)
SELECT week_start, total_actions, coalesce(actions, 0) AS total_actions_last_year,
    coalesce((total_actions - actions) / actions, 0) AS total_actions_growth
FROM weeks
LEFT JOIN earlier USING (week_start)
