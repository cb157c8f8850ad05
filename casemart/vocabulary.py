"""Controlled labels written by the cleaning step and used by measures.

A cleaned column contains a controlled label, ``MISSING``, ``INVALID``, or null.
Null does not mean missing. It means that no cleaning rule matches the raw value yet.
"""

# Data quality sentinels: the field was left blank, or its value is not a valid answer.
MISSING = "Missing entry"
INVALID = "Invalid entry"
SENTINELS = (MISSING, INVALID)

# Placeholder for a staff name or an age that was not recorded.
UNKNOWN = "Unknown"

# Marks an enquiry as regulated immigration advice.
REGULATED = "IAA"

# Gender dropdown labels.
FEMALE = "Female (including trans woman)"
MALE = "Male (including trans man)"
NON_BINARY = "Non-binary"
OTHER_GENDER = "Other (not listed)"
UNDISCLOSED = "Prefer not to say"

# Client fields covered by data quality checks, in report order.
DEMOGRAPHIC_FIELDS = (
    "gender",
    "nationality",
    "ethnic_origin",
    "spoken_language",
    "english_proficiency",
    "employment_status",
    "housing_status",
    "housing_provider",
    "client_immigration_status",
    "marital_status",
    "sexual_orientation",
    "religion",
    "disability",
)
