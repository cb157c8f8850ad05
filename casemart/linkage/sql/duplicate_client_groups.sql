-- All pairs of matching clients, and everyone that a chain of them reaches.
WITH RECURSIVE entered AS (
    SELECT client_id,
        nullif(lower(regexp_replace(
            regexp_replace(COLUMNS('surname|first_names'), '\p{Cc}', '', 'g'), '^\pZ+|\pZ+$', '', 'g'
        )), ''),
        regexp_replace(date_of_birth, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS typed_date,
        if(
            regexp_full_match(typed_date, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
                AND NOT contains(typed_date, '0000'),
            try_strptime(typed_date, ['%Y-%m-%d', '%d/%m/%Y']), NULL
        ) AS born,
        regexp_replace(upper(ho_ref_number), '[^A-Z0-9]', '', 'g') AS number
    FROM crm_clients
    JOIN pivot_client_attributes ON client_reference = client_id
    WHERE client_deleted_at IS NULL
), matches (here, there) AS (
    SELECT a.client_id, b.client_id FROM entered a JOIN entered b USING (surname, first_names, born)
    UNION
    SELECT a.client_id, b.client_id FROM entered a JOIN entered b USING (number)
    WHERE regexp_matches(number, '\d')
), reached (client_id, here) AS (
    SELECT * FROM matches
    UNION
    SELECT client_id, there FROM reached JOIN matches USING (here)
)
SELECT client_id, min(here) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
HAVING group_size > 1
