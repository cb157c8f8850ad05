"""Example-based tests for the cleaning rules. All raw values and postcodes are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from casemart import Extracts, Options, Store
from casemart.cleaning import jobs, postcodes
from casemart.cleaning.categories import (
    CategoryCleaner,
    apply_value_map,
    distinct_raw_values,
)
from casemart.cleaning.review import suggest_labels
from casemart.plans.conform import Conformer
from casemart.vocabulary import (
    FEMALE,
    INVALID,
    MALE,
    MISSING,
    NON_BINARY,
    OTHER_GENDER,
    UNDISCLOSED,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_by_key,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def extracts(spark, awkward):
    return Extracts.from_folder(spark, awkward)


@pytest.fixture
def clean(spark, extracts):
    def clean_values(field, values, **options):
        df = create_df(spark, f"typed string, {field} string", zip(values, values))
        cleaner = CategoryCleaner(
            extracts.live_rows("lookup_values"), Options(**options)
        )
        return collect_by_key(cleaner.clean_columns(df, [field]))

    return clean_values


EXAMPLES = {
    "gender": {
        None: MISSING,
        " ": MISSING,
        "N/A": UNDISCLOSED,
        "I prefer not to": UNDISCLOSED,
        "-4.5": INVALID,
        "Flat 3": INVALID,
        "high st": INVALID,
        "F.": FEMALE,
        FEMALE: FEMALE,
        "Transgender (She)": FEMALE,
        "Transgender (He)": MALE,
        "trans (they)": MALE,
        "trans female": OTHER_GENDER,
        "Non-binary": NON_BINARY,
        "her nephew": MALE,
        "male child": MALE,
        "male?": None,
        "non-bin": None,
        "nan": None,
    },
    "nationality": {
        "Elbonian": "Elbonian",
        " ELBONIA": "Elbonian",
        "Unknown": INVALID,
        "": MISSING,
        "elbonian": None,
        "kurd": None,
    },
    "employment_status": {"Student": "Student", "NONE": MISSING, "retired": None},
    "action_type": {
        "Face to Face": "Advice",
        "face  to face": None,
        "Housing": INVALID,
        "Telefone": None,
        "undecided": None,
        "": MISSING,
        "none": None,
    },
    "ethnic_origin": {"": "", None: MISSING},
    "referral_agency": {None: None, "": MISSING, "FOOD HUB": "Food Hub"},
}


@pytest.mark.parametrize("field", EXAMPLES)
def test_maps_raw_values_to_expected_labels(clean, field):
    assert clean(field, list(EXAMPLES[field])) == EXAMPLES[field]


def test_supports_case_insensitive_label_matching(clean):
    assert clean("nationality", ["elbonian"], labels_ignore_case=True) == {
        "elbonian": "Elbonian"
    }


def test_supports_whole_word_gender_cue_matching(clean):
    expected = {
        "trans (they)": OTHER_GENDER,
        "trans (he)": MALE,
        "trans, female to male": MALE,
    }
    assert clean("gender", list(expected), whole_word_gender_cues=True) == expected


def test_gender_cue_review_lists_substring_misclassifications(
    spark, awkward, awkward_sql
):
    clients_sql = "SELECT DISTINCT client_reference FROM stage_interactions WHERE gender = 'trans (they)'"
    expected = {
        "trans (they)": (MALE, OTHER_GENDER, awkward_sql.query(clients_sql).num_rows)
    }
    assert collect_by_key(jobs.gender_cue_review(spark, awkward)) == expected


def test_value_map_join_matches_row_level_cleaning(extracts):
    contacts_df = extracts.live_rows("contacts").select("action_case_id", "action_type")
    cleaner = CategoryCleaner(extracts.live_rows("lookup_values"))
    value_map = cleaner.clean_entries(
        distinct_raw_values(contacts_df, ["action_type"]), ["action_type"]
    )
    joined_df = apply_value_map(contacts_df, ["action_type"], value_map)
    assert collect_row_counts(joined_df) == collect_row_counts(
        cleaner.clean_columns(contacts_df, ["action_type"])
    )
    assert joined_df.count() == contacts_df.count()


def test_stored_value_map_sorts_unmapped_values_first(spark, awkward, tmp_path):
    jobs.clean_gender(spark, awkward, str(tmp_path))
    files = sorted(tmp_path.glob("tables/gender_map/*/*.parquet"))
    stored_labels = [
        value for file in files for value in pq.read_table(file)["clean"].to_pylist()
    ]
    assert stored_labels[0] is None
    assert stored_labels == sorted(
        stored_labels, key=lambda value: (value is not None, value)
    )


def test_suggestions_require_small_absolute_and_relative_edit_distance(spark, extracts):
    expected = {
        "KURDI ": ("Kurdish", 1),
        "Kurdihs": ("Kurdish", 2),
        "ukrd": (None, None),
        "kurd" * 3000: (None, None),
    }
    unmapped_df = create_df(
        spark, "field string, raw string", [("ethnic_origin", raw) for raw in expected]
    )
    assert (
        collect_by_key(
            suggest_labels(unmapped_df, extracts.live_rows("lookup_values")).drop(
                "field"
            )
        )
        == expected
    )


def test_postcodes_are_standardised_by_first_applicable_method(spark, extracts):
    expected = {
        None: (MISSING, "missing"),
        "b11aa": ("B1 1AA", "format"),
        "B1 1AA (old)": ("B1 1AA", "format"),
        "Flat 12B": ("FLAT 12B", "format"),
        "B1 OAA": ("B1 0AA", "typo"),
        "LS1 OAB": ("1S1 0AB", "typo"),
        "b1 aa1": ("B1 1AA", "correction"),
        "CF10-1LL": ("CF10 1LL", "ll"),
        "B1-1AA": (INVALID, "invalid"),
        "1AA": (INVALID, "invalid"),
    }
    raw_df = create_df(spark, "typed string", zip(expected))
    assert (
        collect_by_key(Conformer(extracts).with_final_postcode(raw_df, "typed"))
        == expected
    )


def test_gazetteer_uses_latest_complete_response(extracts):
    assert collect_by_key(
        postcodes.build_gazetteer(extracts.live_rows("postcode_responses"))
    ) == {
        "B11AA": ("Midtown", 'Café "Quarter"', "West Midlands"),
        "B10AA": ("Newtown", None, "West Midlands"),
        "LS10AB": ("Northtown", "East", "Yorkshire"),
        "CF101LL": ("Baytown", "Bay", "Wales"),
        "EH11AA": ("Hilltown", "Hill", "Scotland"),
        "BT11AA": ("Porttown", "Port", None),
    }


@pytest.mark.parametrize(
    "options, expected",
    [
        (
            Options(),
            {
                "b11aa": ("B1 1AA", "Midtown", "West Midlands", "By Hand"),
                "N1 1AA": (INVALID, INVALID, INVALID, ""),
                "BT1 1AA": ("BT1 1AA", "Porttown", INVALID, "Port"),
                "LS1 OAB": (INVALID,) * 4,
                "": (MISSING,) * 4,
            },
        ),
        (
            Options(cache_first=True, repair_inward_only=True),
            {
                "b11aa": ("B1 1AA", "Old Town", "West Midlands", "By Hand"),
                "N1 1AA": ("N1 1AA", "Citytown", "London", ""),
                "LS1 OAB": ("LS1 0AB", "Northtown", "Yorkshire", "East"),
                "OAB": (INVALID,) * 4,
                "": (MISSING,) * 4,
            },
        ),
    ],
)
def test_resolves_postcodes_to_locations(spark, extracts, options, expected):
    raw_df = create_df(spark, "typed string", zip(expected))
    assert (
        collect_by_key(Conformer(extracts, options).with_location(raw_df, "typed"))
        == expected
    )


def test_cache_misses_are_stored_for_lookup(spark, awkward, tmp_path):
    locations_df = jobs.locations_cache_first(spark, awkward, str(tmp_path))
    cache_misses_df = locations_df.where("source != 'cache'").select("final_postcode")
    assert_same_rows(
        Store(spark, str(tmp_path)).read("postcodes_to_look_up"), cache_misses_df
    )


def test_postcode_cache_merge_is_idempotent(spark, awkward, awkward_sql, tmp_path):
    jobs.update_postcode_cache(spark, awkward, str(tmp_path))
    rerun_df = jobs.update_postcode_cache(spark, awkward, str(tmp_path))
    assert_same_rows(rerun_df, awkward_sql.of("update_postcode_cache"))
    assert not rerun_df.where("added").isEmpty()
