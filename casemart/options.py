"""Configuration options that affect the contents of the data model."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from casemart.functions.bands import AGE_BAND_EDGES
from casemart.functions.dates import INPUT_DATE_FORMATS, FiscalCalendar


@dataclass(frozen=True)
class Options:
    """Options for staging, cleaning and modelling source records.

    The defaults reproduce the established figures. Each flag fixes a known issue in those figures
    and therefore changes published numbers, so all flags are opt-in.

    Attributes:
        fy_start_month: Month in which the financial year starts.
        date_formats: Numeric formats used to parse manually entered dates, tried in order.
        renamed_enquiry_types: ``(old, new)`` substring replacements applied to enquiry types.
        age_band_edges: Inclusive lower bound of every age band except the first.
        age_as_of: Reference date for ``age_band``. Defaults to the latest registration date,
            so that the same input always gives the same bands.
        one_client_per_case: Attribute a shared case only to its lead client, so that each action
            counts once rather than once per linked client.
        labels_ignore_case: Match controlled labels case-insensitively.
        whole_word_gender_cues: Match terms such as "he" and "she" only as whole words. Otherwise
            "trans (they)" is classified as male, because "they" contains "he".
        repair_inward_only: Repair O, I and L only where a postcode must have a digit. Otherwise
            "LS1 OAB" becomes "1S1 0AB".
        cache_first: Take all geography columns from the postcode cache on a cache hit.
            Otherwise the cache supplies only the ward.
        rows_per_bucket: Approximate number of rows per hash bucket in large tables. A merge
            rewrites only the buckets that it changes. This does not affect any figures.
    """

    fy_start_month: int = 4
    date_formats: tuple[str, ...] = INPUT_DATE_FORMATS
    renamed_enquiry_types: tuple[tuple[str, str], ...] = (
        ("Legacy Value", "Current Value"),
    )
    age_band_edges: tuple[int, ...] = AGE_BAND_EDGES
    age_as_of: date | None = None
    one_client_per_case: bool = False
    labels_ignore_case: bool = False
    whole_word_gender_cues: bool = False
    repair_inward_only: bool = False
    cache_first: bool = False
    rows_per_bucket: int = field(default=1_000_000, compare=False, repr=False)

    @property
    def fiscal(self) -> FiscalCalendar:
        return FiscalCalendar(self.fy_start_month)


DEFAULT_OPTIONS = Options()
