-- The distinct names on live accounts, capitalised and tidied.
WITH capitalised AS (
    SELECT array_to_string(
        list_transform(
            regexp_extract_all(staff_username, '\pL+|\PL+'),
            lambda word: upper(word[1]) || lower(word[2:])
        ), ''
    ) AS username
    FROM staff
    WHERE staff_deleted_at IS NULL
)
SELECT DISTINCT regexp_replace(username, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$|\p{Cc}', '', 'g') AS name
FROM capitalised
WHERE name <> ''
