-- The cached authorities that differ from the gazetteer's.
SELECT DISTINCT final_postcode, cached.local_authority AS cached_authority,
    replies.local_authority AS current_authority
FROM postcode_cache cached
JOIN gazetteer_from_json replies ON postcode = replace(final_postcode, ' ', '')
WHERE cached_authority <> current_authority
