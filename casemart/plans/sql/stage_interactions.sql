-- The flat table with dates typed, staff names capitalised and text tidied, row by row.
WITH capitalised AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_by$|_owner$|^date_of_')),
        list_reduce(
            list_transform(
                regexp_extract_all(COLUMNS('_by$|_owner$'), '\pL+|\PL+'),
                lambda word: upper(word[1]) || lower(word[2:])
            ),
            lambda so_far, word: so_far || word, ''
        ),
        regexp_replace(COLUMNS('^date_of_'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM flatten_interactions
), tidied AS (
    SELECT COLUMNS('_time$|^client_immigration_status_'),
        COLUMNS(lambda c: suffix(c, '_date') AND NOT prefix(c, 'client_immigration'))::DATE,
        if(
            regexp_full_match(COLUMNS('^date_of_'), '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
                AND NOT contains(COLUMNS('^date_of_'), '0000'),
            try_strptime(COLUMNS('^date_of_'), ['%Y-%m-%d', '%d/%m/%Y'])::DATE,
            NULL
        ),
        regexp_replace(
            COLUMNS(lambda c: NOT regexp_matches(c, '_time$|_date$|^date_of_'))::VARCHAR,
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$|\p{Cc}', '', 'g'
        )
    FROM capitalised
)
SELECT * REPLACE (replace(enquiry_type, 'Legacy Value', 'Current Value') AS enquiry_type)
FROM tidied
