WITH accounts AS (
    SELECT lower(rtrim(staff_username, ' ')) AS username, staff_primary_site,
        regexp_replace(staff_primary_site, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$|\p{Cc}', '', 'g')
            AS site
    FROM staff
    WHERE staff_deleted_at IS NULL AND staff_username IS NOT NULL
)
SELECT username, count(DISTINCT site) AS sites, arg_max(site, staff_primary_site) AS credited_site,
    (
        SELECT count(*) FROM contacts
        WHERE action_deleted_at IS NULL AND lower(rtrim(action_by, ' ')) = username
    ) AS contacts
FROM accounts
GROUP BY username
HAVING sites > 1
