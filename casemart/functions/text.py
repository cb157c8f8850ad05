"""Free-text cleaning and normalisation for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's ``trim`` removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Matches text with no control characters and no leading or trailing whitespace.
_CLEAN_TEXT_PATTERN = r"\A(?!\p{Z})(?>\P{Cc}*)\z(?<!\p{Z})"


def trim_text(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_control_chars(text: Column | str) -> Column:
    """Remove all control characters, including tabs and line breaks."""
    return F.regexp_replace(text, r"\p{Cc}", "")


def tidy(text: Column | str) -> Column:
    """Trim, then remove control characters. Leading or trailing spaces exposed by the removal are kept."""
    return _clean_if_needed(text, strip_control_chars(trim_text(text)))


def match_key(text: Column | str) -> Column:
    """Normalise free text for matching against rules or other free text."""
    return F.lower(_clean_if_needed(text, trim_text(strip_control_chars(text))))


def _clean_if_needed(text: Column | str, cleaned: Column) -> Column:
    """Skip cleaning for values that are already clean. Most are, and checking costs a third as much."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_CLEAN_TEXT_PATTERN), text).otherwise(cleaned)


def source_key(text: Column | str) -> Column:
    """Normalise text to match the casework database's collation, which ignores case and trailing spaces."""
    return F.lower(F.rtrim(text))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return text.isNull() | (trim_text(text) == "")


def proper_case(text: Column | str) -> Column:
    """Capitalise the first letter and each letter after a non-letter: "Mary-Jane O'Neil".

    ``initcap`` starts words only after a space, so every non-letter gets one for the call.
    """
    spaced = F.regexp_replace(text, r"\P{L}", "$0 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def person_name(text: Column) -> Column:
    """Normalise a name's case and padding. Equivalent to ``tidy(proper_case(text))``.

    Nearly all names contain only letters, spaces, hyphens and apostrophes. These use a fast path
    that avoids regex replacement and costs a third as much.
    """
    fast_path = F.trim(text)
    for separator in "-'":
        fast_path = F.replace(fast_path, F.lit(separator), F.lit(f"{separator} "))
    fast_path = F.initcap(fast_path)
    for separator in "-'":
        fast_path = F.replace(fast_path, F.lit(f"{separator} "), F.lit(separator))
    fallback = strip_control_chars(trim_text(proper_case(text)))
    return F.when(text.rlike(r"\A(?>[\p{L} '-]*)\z"), fast_path).otherwise(fallback)
