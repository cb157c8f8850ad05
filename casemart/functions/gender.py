"""Fallback classification of free-text gender values that have no exact match in the lookup rules.

All functions expect trimmed, lowercase text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.functions.text import trim_text
from casemart.vocabulary import FEMALE, MALE, NON_BINARY, OTHER_GENDER

# Characters ignored when matching a value against the known spellings.
PUNCTUATION = ".,;:'`-_()/\\"

# Fragments of addresses and contact details that indicate a value was entered in the wrong field.
WRONG_FIELD_PATTERN = (
    r"flat|room|road|waterloo|street|\Ast | st | st\z| ave|hotel|homeless|@"
)

# Keywords used to classify values containing "trans". The first matching label takes precedence.
TRANS_CUES = {
    FEMALE: ("she", "male to female", "mtf", "trans woman", "transwoman"),
    MALE: ("he", "female to male", "ftm", "trans man", "transman"),
}

_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"


def strip_punctuation(text: Column | str) -> Column:
    return trim_text(F.translate(text, PUNCTUATION, ""))


def is_prefer_not_to_say(text: Column) -> Column:
    return text.contains("prefer not")


def is_wrong_field_value(text: Column) -> Column:
    """Check whether the value is a number, or part of a postal or email address."""
    return text.rlike(f"{_NUMBER}|{WRONG_FIELD_PATTERN}")


def infer_gender_label(
    normalised_text: Column, *, whole_word_cues: bool = False
) -> Column:
    """Infer a gender label from text with punctuation removed. Return null if nothing matches.

    Cues match as substrings unless ``whole_word_cues`` is set. This misclassifies some people, since
    "he" also matches "they" and "other", but is consistent with existing reporting.
    """
    boundary = r"\b" if whole_word_cues else ""
    patterns = [
        (rf"(?s)\A(?=.*trans).*{boundary}({'|'.join(cues)}){boundary}", label)
        for label, cues in TRANS_CUES.items()
    ]
    patterns += [
        ("trans", OTHER_GENDER),
        ("nonbinary", NON_BINARY),
        ("nephew", MALE),
        ("female", FEMALE),
        (r"\Amale", MALE),
    ]
    return F.coalesce(
        *(F.when(normalised_text.rlike(pattern), label) for pattern, label in patterns)
    )
