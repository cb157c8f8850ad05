"""UK postcode parsing and validation. A "compact" postcode has only uppercase letters and digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outward code prefixes for the countries where the lookup service returns no region.
REGION_PREFIXES = {
    "Scotland": "AB DD DG EH FK G HS IV KA KW KY ML PA PH TD ZE".split(),
    "Wales": "CF CH LD LL NP SA SY".split(),
}

# Letters commonly mistyped for digits, and their replacements.
_LOOKALIKES, _DIGITS = "OIL", "011"


def compact(uppercase_text: Column | str) -> Column:
    return F.regexp_replace(uppercase_text, "[^A-Z0-9]", "")


def strip_suffix(text: Column | str) -> Column:
    """Remove a trailing annotation such as "(old)", "/ flat 2" or "- hostel"."""
    return F.regexp_extract(text, r"\A[^(/-]*", 0)


def outward_code(postcode: Column) -> Column:
    """Return a compact postcode without its last three characters."""
    return F.left(postcode, F.length(postcode) - 3)


def format_postcode(postcode: Column) -> Column:
    return F.concat(outward_code(postcode), F.lit(" "), F.substring(postcode, -3, 3))


def is_well_formed(postcode: Column) -> Column:
    """Check whether a compact postcode ends in the format 9AA, 99A or 9A9, after any non-empty outward code."""
    return postcode.rlike(r".\d([A-Z][A-Z\d]|\d[A-Z])\z")


def is_double_l_code(postcode: Column) -> Column:
    """Check whether a compact postcode ends in LL after a plausible outward code, as Welsh postcodes may."""
    return (
        postcode.endswith("LL")
        & (F.length(postcode) > 4)
        & outward_code(postcode).rlike(r"\d")
    )


def repair_lookalikes(postcode: Column, *, inward_only: bool = False) -> Column:
    """Replace O with 0, and I and L with 1. ``inward_only`` limits this to the inward digit position."""
    if not inward_only:
        return F.translate(postcode, _LOOKALIKES, _DIGITS)
    inward_digit = F.translate(F.substring(postcode, -3, 1), _LOOKALIKES, _DIGITS)
    return F.concat(outward_code(postcode), inward_digit, F.substring(postcode, -2, 2))


def infer_region(postcode: Column) -> Column:
    """Infer the country from a compact postcode's outward letters. Return null if no prefix matches."""
    outward_letters = F.regexp_replace(outward_code(postcode), "[^A-Z]", "")
    candidates = [
        F.when(outward_letters.rlike(rf"\A({'|'.join(prefixes)})"), region)
        for region, prefixes in REGION_PREFIXES.items()
    ]
    return F.coalesce(*candidates)
