-- The flat table without contact details and official reference numbers.
SELECT * EXCLUDE (
    mobile_number, email, house_number, address_line_1, address_line_2, post_code, town, known_as,
    nino, ho_ref_number, nass_ref_number, next_of_kin_name, next_of_kin_contact_number
)
FROM flatten_interactions
