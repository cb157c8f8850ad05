"""Column definitions and source mappings for the flat table and the star schema."""

from casemart.vocabulary import DEMOGRAPHIC_FIELDS

CLIENT_KEY = "client_reference"
ENQUIRY_KEY = "enquiry_reference"
ENQUIRY_DATES = ("enquiry_date", "enquiry_closed_date")

# The case ID and client ID columns of each source table.
CASE_ID_COLUMNS = {
    "contacts": "action_case_id",
    "cases": "case_id",
    "case_client_link": "link_case_id",
    "case_attributes": "case_attr_case_id",
    "case_ownership_history": "hist_case_id",
}
CLIENT_ID_COLUMNS = {
    "crm_clients": "client_id",
    "client_attributes": "attr_client_id",
    "client_relationships": "rel_client_id",
}

# Flat table columns copied directly from a source column.
CLIENT_SOURCE_COLUMNS = {
    CLIENT_KEY: "client_id",
    "is_main_client": "is_primary_client",
    "client_added_date": "created_at",
    "client_added_by": "created_by",
}
CASE_SOURCE_COLUMNS = {
    ENQUIRY_KEY: "case_id",
    "enquiry_date": "case_date",
    "enquiry_created_by": "case_created_by",
    "enquiry_type": "case_type",
    "enquiry_owner": "case_owner",
    "enquiry_immigration_status": "case_current_status",
    "current_status_grant_date": "case_status_grant_date",
    "current_status_expiry_date": "case_status_expiry_date",
    "consent_type": "case_consent_type",
    "q1_answer": "case_q1_answer",
    "q2_answer": "case_q2_answer",
    "q3_answer": "case_q3_answer",
    "desired_outcome": "case_desired_outcome",
    "enquiry_info": "case_notes",
    "actual_outcome": "case_actual_outcome",
    "outcome_reason": "case_outcome_reason",
    "enquiry_closed_date": "case_closed_at",
    "enquiry_closed_by": "case_closed_by",
}
CONTACT_SOURCE_COLUMNS = {
    "action_date": "action_date",
    "action_by": "action_by",
    "action_type": "action_type",
    "action_time": "action_duration_mins",
    "action_info": "action_notes",
    "action_deadline_date": "action_deadline_date",
}

# Flat table attribute columns, mapped to their field names in the casework system.
CLIENT_FIELDS = {
    "surname": "Surname",
    "first_names": "First Names",
    "date_of_birth": "Date Of Birth",
    "nationality": "Nationality",
    "gender": "Gender",
    "gender_assigned_at_birth": "Gender At Birth",
    "ethnic_origin": "Ethnic Origin",
    "religion": "Religion",
    "marital_status": "Marital Status",
    "sexual_orientation": "Sexual Orientation",
    "disability": "Disability",
    "spoken_language": "Spoken Language",
    "english_proficiency": "English Proficiency",
    "date_of_arrival": "Date Of Arrival",
    "employment_status": "Employment Status",
    "housing_status": "Housing Status",
    "housing_provider": "Housing Provider",
    "client_immigration_status": "Immigration Status",
    "client_immigration_status_grant_date": "Status Date Granted",
    "client_immigration_status_expiry_date": "Status Expiry Date",
    "inbound_referral_agency": "Referral Source",
    "inbound_signpost_route": "Referral Route",
    "client_project_tag": "Project Tag",
    "mobile_number": "Mobile Number",
    "email": "Email",
    "house_number": "House Number",
    "address_line_1": "Address Line 1",
    "address_line_2": "Address Line 2",
    "post_code": "Post Code",
    "town": "Town",
    "known_as": "Known As",
    "nino": "National Insurance No",
    "ho_ref_number": "Home Office Ref",
    "nass_ref_number": "Asylum Support Ref",
    "next_of_kin_name": "Next Of Kin Name",
    "next_of_kin_contact_number": "Next Of Kin Contact",
}
CASE_FIELDS = {
    "enquiry_project_tag": "Project Tag",
    "enquiry_project_tag_2": "Project Tag 2",
    "how_did_they_hear_about_us": "Referral Source",
    "referral_signposting_source": "Signpost Source",
    "vulnerabilities": "Vulnerabilities",
}

# Contact details and official reference numbers (PII), which are excluded from the analytics view.
PERSONAL_COLUMNS = (
    "mobile_number",
    "email",
    "house_number",
    "address_line_1",
    "address_line_2",
    "post_code",
    "town",
    "known_as",
    "nino",
    "ho_ref_number",
    "nass_ref_number",
    "next_of_kin_name",
    "next_of_kin_contact_number",
)

# Flat table columns, grouped by entity. Activity columns aggregate all the actions of an enquiry.
CLIENT_COLUMNS = (*CLIENT_SOURCE_COLUMNS, "household_reference", *CLIENT_FIELDS)
ENQUIRY_COLUMNS = (
    *CASE_SOURCE_COLUMNS,
    "previous_owners",
    *(column for column in CASE_FIELDS if column != "enquiry_project_tag_2"),
)
ACCOUNT_COLUMNS = ("staff_access_level", "staff_site")
ACTION_COLUMNS = (
    *CONTACT_SOURCE_COLUMNS,
    "referral_agency",
    "referral_date",
    "signpost_agency",
    "signpost_date",
    *ACCOUNT_COLUMNS,
)
ACTIVITY_COLUMNS = (
    "last_action_date",
    "latest_deadline_date",
    "enquiry_time",
    "last_action_info",
)
FLAT_COLUMNS = CLIENT_COLUMNS + ENQUIRY_COLUMNS + ACTION_COLUMNS + ACTIVITY_COLUMNS

# Star schema tables.
FACT_ACTIONS = (
    CLIENT_KEY,
    ENQUIRY_KEY,
    "action_date",
    "action_by",
    "action_type",
    "action_time",
    "referral_agency",
    "signpost_agency",
    "staff_site",
    "enquiry_owner",
    "enquiry_closed_by",
)
# The fact table keeps staged agency names. Reports can request the cleaned names through these columns.
CLEAN_AGENCIES = {
    "clean_referral_agency": "referral_agency",
    "clean_signpost_agency": "signpost_agency",
}
DIM_CLIENT = (
    CLIENT_KEY,
    "household_reference",
    "client_added_date",
    "client_added_by",
    "date_of_birth",
    "age_band",
    *DEMOGRAPHIC_FIELDS,
    "post_code",
    "postcode",
    "local_authority",
    "region",
    "ward",
)
DIM_ENQUIRY = (
    ENQUIRY_KEY,
    CLIENT_KEY,
    "enquiry_date",
    "enquiry_closed_date",
    "enquiry_type",
    "enquiry_created_by",
    "enquiry_owner",
    "enquiry_closed_by",
    "previous_owners",
    "enquiry_immigration_status",
    "q1_answer",
    "q2_answer",
    "q3_answer",
    "desired_outcome",
    "actual_outcome",
    "outcome_reason",
    "enquiry_project_tag",
    *ACTIVITY_COLUMNS,
    "is_iaa",
    "closure_time_band",
    "closure_time_band_sort",
)
DIM_STAFF = ("name",)
DIM_DATE = ("date", "fy", "fy_label", "fy_month_no", "month", "quarter", "week")

DIMENSION_KEYS = {
    "dim_client": CLIENT_KEY,
    "dim_enquiry": ENQUIRY_KEY,
    "dim_staff": "name",
    "dim_date": "date",
}

# The dimension referenced by each foreign key column.
RELATIONSHIPS = {
    "fact_actions": {
        CLIENT_KEY: "dim_client",
        ENQUIRY_KEY: "dim_enquiry",
        "action_date": "dim_date",
        "action_by": "dim_staff",
        "enquiry_owner": "dim_staff",
        "enquiry_closed_by": "dim_staff",
    },
    "dim_enquiry": {
        CLIENT_KEY: "dim_client",
        "enquiry_date": "dim_date",
        "enquiry_closed_date": "dim_date",
        "enquiry_owner": "dim_staff",
        "enquiry_created_by": "dim_staff",
        "enquiry_closed_by": "dim_staff",
    },
    "dim_client": {"client_added_by": "dim_staff"},
}
