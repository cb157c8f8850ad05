-- Every category cell of every staged interaction.
SELECT client_reference, field, raw
FROM stage_interactions UNPIVOT INCLUDE NULLS (raw FOR field IN (
    gender, nationality, ethnic_origin, spoken_language, employment_status, housing_status,
    housing_provider, client_immigration_status, enquiry_immigration_status, action_type,
    referral_agency, signpost_agency
))
