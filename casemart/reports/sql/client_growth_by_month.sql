WITH months AS (
    SELECT month_start, count(DISTINCT client_reference) AS total,
        count(DISTINCT client_reference)
            FILTER (date_trunc('month', client_added_date) = month_start) AS fresh
    FROM dated_facts
    JOIN dim_client USING (client_reference)
    GROUP BY ALL
), compared AS (
    SELECT date AS month_start,
        coalesce(this.total, 0) AS total_clients, coalesce(this.fresh, 0) AS new_clients,
        total_clients - new_clients AS returning_clients,
        coalesce(prior.total, 0) AS total_clients_last_year,
        coalesce(prior.fresh, 0) AS new_clients_last_year,
        total_clients_last_year - new_clients_last_year AS returning_clients_last_year,
        coalesce((2000 * abs(total_clients - prior.total) + prior.total) // (2 * prior.total), 0)
            AS tenths
    FROM dim_date
    LEFT JOIN months this ON this.month_start = date
    LEFT JOIN months prior ON prior.month_start = date - INTERVAL 1 YEAR
    WHERE coalesce(this.total, prior.total) IS NOT NULL
)
SELECT * EXCLUDE (tenths),
    coalesce((total_clients - total_clients_last_year) / nullif(total_clients_last_year, 0), 0)
        AS total_clients_growth,
    coalesce((new_clients - new_clients_last_year) / nullif(new_clients_last_year, 0), 0)
        AS new_clients_growth,
    coalesce(
        (returning_clients - returning_clients_last_year) / nullif(returning_clients_last_year, 0), 0
    ) AS returning_clients_growth,
    CASE sign(total_clients_growth) WHEN 1 THEN '▲ ' WHEN -1 THEN '▼ ' ELSE '' END
        || printf('%d.%d%%', tenths // 10, tenths % 10) AS growth_label
FROM compared
