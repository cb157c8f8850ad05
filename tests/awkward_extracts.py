"""Small source tables made up mostly of edge cases.

All names, reference numbers, postcodes and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
import random

from casemart.sources.schemas import SOURCE_TABLES
from casemart.vocabulary import FEMALE, INVALID, MALE, MISSING, UNDISCLOSED

# Boundary values around year ends, leap days, era changes and band edges, plus ties and a long gap.
TIMESTAMPS = [
    None,
    "2016-02-29",
    "2018-12-31T23:59",
    "2019-01-01",
    "2020-02-28",
    "2020-02-29T09:00",
    "2021-02-27",
    "2021-02-28",
    "2021-03-01",
    "2023-02-28",
    "2023-03-31T23:59:59.999999",
    "2023-04-01",
    "2023-05-01T23:00",
    "2023-05-02",
    "2023-06-30",
    "2023-07-01",
    "2023-09-28",
    "2023-09-29",
    "2023-10-02",
    "2023-10-03",
    "2024-02-29",
    "2024-03-31T12:00",
    "2024-04-01",
    "2024-06-30T18:00",
    "2024-07-01",
    "2025-02-27",
    "2025-02-28",
    "2025-03-31T23:59",
    "2025-04-01",
    "2026-03-31",
    "2026-04-01",
    "2026-06-29",
    "2026-06-30T08:00",
    "2027-03-30",
]
PEOPLE = [
    None,
    "",
    " ",
    "ann o'dell",
    "ANN O'DELL ",
    " Ann O'Dell",
    "bo-él ørn",
    "BO-ÉL ØRN\x1a",
    "\x01 cy d.e",
    "cy\td.e",
    "unknown",
    "left us",
]
AGENCIES = [
    None,
    None,
    "",
    "Food Hub",
    "FOOD HUB\xa0",
    "foodhub",
    "Law Aid",
    "law aide",
    "n/a",
    "?",
]
ACTION_TYPES = [
    None,
    "",
    "Advice",
    "advice",
    "Face to Face",
    "face  to face",
    "Telephone",
    "Telefone",
    "Email\r\n",
    "Referral",
    "REFERRAL ",
    " Referral",
    "Signpost",
    "signpost\t",
    "Housing",
    "undecided",
]
ENQUIRY_TYPES = [
    None,
    "",
    " ",
    "Visa",
    "visa",
    "Visa\x7f",
    "Legacy Value",
    "On Legacy Value 2",
]
STATUSES = [
    None,
    "Settled",
    "ilr",
    "(NRPF) Limited Leave to Remain (LLR)",
    "setled",
    "\u2003",
]
NOTES = [
    None,
    "",
    "Rang them.",
    "rang\nagain ",
    "Ж\U0001f642",
    "Ж\uffee",
    "12345",
    "Long. " * 2500,
]
POSTCODES = [
    None,
    "",
    "b11aa",
    "B1 1AA (old)",
    "b1 oaa",
    "LS1 OAB",
    "B1-1AA",
    "CF10-1LL",
    "EH1 1AA",
    "g1 1aa",
    "BT1 1AA",
    "Flat 12B",
    "1AA",
    "B1 AA1",
    "x1 aa1",
    "N1 1AA/2",
    "Z9 9ZZ",
    "\x01 b1 1aa",
]
CLIENT_VALUES = {
    "Surname": ["Roe", " ROE\x1a", "Röe", "", "Poe"],
    "First Names": ["Al", "al\xa0", "Bea", None],
    "Date Of Birth": [
        "2006-03-31",
        "31/3/2006",
        " 01/04/2006\r\n",
        "2000-02-29",
        "1959-03-31",
        "31/02/1990",
        "1990",
        "2090-01-01",
        "1990-1-5",
        "0000-01-01",
        "2006-03-31\x1a",
    ],
    "Home Office Ref": [
        "a1",
        "A-1",
        "B2",
        "b 2",
        "C3",
        "D4",
        "E5",
        "F6",
        "pending",
        "",
        None,
    ],
    "Gender": [
        FEMALE,
        FEMALE,
        "F.",
        "female",
        "M",
        "male?",
        "trans (they)",
        "Transgender",
        "N/A",
        "42",
        "flat 3",
        "non-binary",
        "nephew",
        "",
        "x",
        "unsure",
        "Prefer not",
        "q!",
    ],
    "Nationality": [
        "Elbonian",
        "elbonian",
        "ELBONIA",
        "Elbonain",
        "Ruritanian",
        "unknown",
        "\t",
        "é",
    ],
    "Ethnic Origin": ["White British", "Kurdish", "kurd", "kurdi", ""],
    "Spoken Language": ["Dari", "dari ", "Tigre", "\x01 Dari"],
    "Employment Status": ["Student", "student", "None", "retired"],
    "Housing Status": ["Renting", "rents"],
    "Housing Provider": ["Council", "undecided"],
    "Immigration Status": STATUSES,
    "Religion": ["None", "none", "Other", INVALID, "\xa0"],
    "Disability": ["Mobility Impairment", "mobility impairment", "No"],
    "English Proficiency": ["Good"],
    "Marital Status": ["Single", "Single \x7f"],
    "Sexual Orientation": ["Declined"],
    "Post Code": POSTCODES,
    "Status Date Granted": [" soon ", "2020-01-01"],
    "Shoe Size": ["5", "6"],
}
CASE_VALUES = {
    "Project Tag": ["A", "B ", "", None],
    "Project Tag 2": ["C"],
    "Other": ["x", "y"],
}

LABELS = {
    "action_type": [
        "Advice",
        "Telephone",
        "Email",
        "Referral",
        "Signpost",
        "Advice",
        "",
    ],
    "nationality": ["Elbonian", "Ruritanian"],
    "ethnic_origin": ["White British", "Kurdish", ""],
    "spoken_language": ["Dari", "Tigre"],
    "employment_status": ["Student"],
    "housing_status": ["Renting"],
    "housing_provider": ["Council"],
    "client_immigration_status": ["Settled", "(NRPF) Limited Leave to Remain (LLR)"],
    "enquiry_immigration_status": ["Settled"],
    "referral_agency": ["Food Hub", "Law Aid"],
    "signpost_agency": ["Food Hub"],
}
RULES = [
    ("action_type", "variant", "face to face", "Advice", True),
    ("action_type", "variant", "face to face", "Email", True),
    ("action_type", "variant", "housing", INVALID, True),
    ("action_type", "variant", "telefone", "Telephone", False),
    ("action_type", "variant", "undecided", None, True),
    ("action_type", "variant", "undecided", "Advice", True),
    ("nationality", "variant", "elbonia", "Elbonian", True),
    ("nationality", "variant", "unknown", INVALID, True),
    ("ethnic_origin", "variant", "kurd", "Kurdish", True),
    ("employment_status", "variant", "retired", "Unavailable For Work", None),
    ("housing_provider", "variant", "undecided", None, True),
    ("housing_provider", "variant", "rents", "Council", True),
    ("client_immigration_status", "variant", "ilr", "Settled", True),
    ("referral_agency", "variant", "food hub", "Food Hub", True),
    ("referral_agency", "variant", "n/a", MISSING, True),
    ("signpost_agency", "variant", "?", INVALID, True),
    ("gender", "variant", "n/a", UNDISCLOSED, True),
    ("gender", "variant", "male?", None, True),
    ("gender", "spelling", "f", FEMALE, True),
    ("gender", "spelling", "m", MALE, True),
    ("gender", "spelling", "female including trans woman", FEMALE, True),
    ("postcode", "correction", "B1 AA1", "B1 1AA", True),
    ("postcode", "correction", "X1 AA1", None, True),
    ("iaa", "pair", "Visa", "Tier 1", True),
    ("iaa", "pair", "Visa", "Tier 1", True),
    ("iaa", "pair", "Current Value", "Tier 1", True),
    ("iaa", "pair", "Visa", "Tier 2", False),
]


def make_postcode_response(
    authority: str | None, ward: str | None, region: str | None
) -> str:
    result = {"admin_district": authority, "admin_ward": ward, "region": region}
    return json.dumps({"result": {"codes": {"admin_district": "X1"}, **result}})


RESPONSES = [
    (
        "B11AA",
        make_postcode_response("Old Town", "North", "West Midlands"),
        "2020-01-01",
    ),
    (
        "B11AA",
        make_postcode_response("Midtown", 'Café "Quarter"', "West Midlands"),
        "2021-01-01",
    ),
    ("B11AA", make_postcode_response("Cut", "Off", "London")[:-1], "2022-01-01"),
    ("B11AA", make_postcode_response("Trailing", "Junk", "London") + "]", "2023-01-01"),
    (
        "B11AA",
        make_postcode_response("Forged", "End", "London") + ',{"end":true}] junk',
        "2024-01-01",
    ),
    ("B10AA", make_postcode_response("Midtown", None, "West Midlands"), "2021-01-01"),
    ("B10AA", make_postcode_response("Newtown", None, "West Midlands"), "2021-01-01"),
    ("LS10AB", make_postcode_response("Northtown", "East", "Yorkshire"), "2021-01-01"),
    ("CF101LL", make_postcode_response("Baytown", "Bay", None), "2021-01-01"),
    ("EH11AA", make_postcode_response("Hilltown", "Hill", None), "2021-01-01"),
    ("G11AA", make_postcode_response(None, "River", None), "2021-01-01"),
    ("BT11AA", make_postcode_response("Porttown", "Port", None), "2021-01-01"),
    ("N11AA", "<html>busy</html>", "2021-01-01"),
    ("N11AA", None, "2021-01-02"),
    ("N11AA", '{"result": null}', "2021-01-03"),
]
CACHE = [
    ("B1 1AA", "Old Town", "West Midlands", "By Hand"),
    ("B1 1AA", "Older Town", None, "Also By Hand"),
    ("b1 0aa", "Midtown", "West Midlands", "Lower Case"),
    ("N1 1AA", "Citytown", "London", ""),
    ("N1 1AA", "Citytown", "London", ""),
    ("Z9 9ZZ", None, None, "Ward Only"),
    (None, "Nowhere", " ", None),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve source tables."""
    rng = random.Random(seed)
    pick = rng.choice
    client_ids = list(range(-2, 98))
    case_ids = list(range(1, 130))
    client_fks = [None, 999, *client_ids]
    case_fks = [None, 999, *case_ids]

    def pick_deleted_at() -> str | None:
        return pick(TIMESTAMPS) if rng.random() < 0.1 else None

    def make_attribute_rows(
        entity_ids: list[int], values_by_field: dict[str, list]
    ) -> list[tuple]:
        return [
            (
                entity_id,
                pick([field, field, field.upper(), f"{field}  "]),
                pick(choices),
                pick_deleted_at(),
            )
            for entity_id in entity_ids
            for field, choices in values_by_field.items()
            for _ in range(pick([0, *[1] * 12, 2]))
        ]

    def make_case_row(case_id: int) -> tuple:
        answers = [
            pick(["Yes", "", None]),
            pick(["Urgent", None]),
            pick(["Tier 1 ", "Tier 2", None]),
        ]
        return (
            case_id,
            pick(TIMESTAMPS),
            pick(PEOPLE),
            pick(ENQUIRY_TYPES),
            pick(PEOPLE),
            pick(STATUSES),
            pick(TIMESTAMPS),
            pick(TIMESTAMPS),
            "Spoken",
            *answers,
            "Help",
            pick(NOTES),
            pick(["Won", "Lost\t", "", None]),
            None,
            pick([*TIMESTAMPS, *[None] * 9]),
            pick(PEOPLE),
            pick_deleted_at(),
        )

    def make_contact_row() -> tuple:
        return (
            pick([*case_fks, *[1] * 40]),
            pick(TIMESTAMPS),
            pick(PEOPLE),
            pick(ACTION_TYPES),
            pick([None, None, 0, -5, 10, 45]),
            pick(NOTES),
            pick([*TIMESTAMPS, *[None] * 40]),
            pick(AGENCIES),
            pick(TIMESTAMPS),
            pick_deleted_at(),
        )

    contacts = [make_contact_row() for _ in range(480)]
    links = [(pick(case_fks), pick(client_fks), pick_deleted_at()) for _ in range(230)]
    chain_edges = [
        (client_id, client_id + 1, "2030-01-01", None) for client_id in range(70, 90)
    ]
    cycle_edges = [
        (a, b, "2030-01-01", None) for a, b in [(90, 90), (91, 92), (92, 91), (93, 91)]
    ]
    edges = [
        (
            pick(client_fks[:72]),
            pick(client_fks),
            pick(TIMESTAMPS[:3]),
            pick_deleted_at(),
        )
        for _ in range(60)
    ]
    label_rows = [
        (name, "label", label, None, True)
        for name, labels in LABELS.items()
        for label in labels
    ]
    sites = [None, "North", "South\r\n", "\x01 North"]
    rows = {
        "contacts": contacts + contacts[:40],
        "cases": [make_case_row(case_id) for case_id in case_ids],
        "case_client_link": links + links[:20],
        "crm_clients": [
            (
                client_id,
                pick([True, False, None]),
                pick(TIMESTAMPS),
                pick(PEOPLE),
                pick_deleted_at(),
            )
            for client_id in client_ids
        ],
        "client_attributes": make_attribute_rows([*client_ids[3:], 999], CLIENT_VALUES),
        "client_relationships": chain_edges + cycle_edges + edges,
        "case_attributes": make_attribute_rows([*case_ids[10:], 999], CASE_VALUES),
        "case_ownership_history": [
            (pick(case_fks[:40]), pick(PEOPLE)) for _ in range(70)
        ],
        "staff": [
            (name, pick(["Adviser", None]), pick(sites), pick_deleted_at())
            for name in PEOPLE[:-1] * 2
        ],
        "lookup_values": [
            (order, *rule) for order, rule in enumerate(label_rows + RULES)
        ],
        "postcode_responses": RESPONSES,
        "postcode_cache": CACHE,
    }
    # A multi-client case whose total time is repeated on every contact that has a duration.
    rows["cases"].append((130, "2024-05-01", *[None] * 17))
    rows["case_client_link"] += [(130, client_id, None) for client_id in (1, 2, 3, 3)]
    rows["contacts"] += [
        (130, "2024-05-01", None, None, minutes, *[None] * 5)
        for minutes in (90, 90, 90, None)
    ]
    return {
        name: [
            dict(zip(SOURCE_TABLES[name].columns, row, strict=True)) for row in table
        ]
        for name, table in rows.items()
    }


def make_tables_before(cutoff: str) -> dict[str, list[dict]]:
    """Generate the edge case tables, excluding contacts and soft deletes dated on or after ``cutoff``."""
    tables = make_edge_case_tables()
    tables["contacts"] = [
        row for row in tables["contacts"] if (row["action_date"] or "") < cutoff
    ]
    for name in ("contacts", "cases", "case_client_link", "crm_clients"):
        deleted_at_column = SOURCE_TABLES[name].deleted_at
        for row in tables[name]:
            if (row[deleted_at_column] or "") >= cutoff:
                row[deleted_at_column] = None
    return tables
