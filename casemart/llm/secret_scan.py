"""Detect credentials in text, including multi-part credentials.

Some patterns indicate a secret in any context. Others, such as a username, a server address or forty
base64 characters, are common in harmless text and matter only near the rest of a credential.
These weak candidates are interval-joined to the other matches in their paragraph, and reported only if a
complementary part is nearby. Only built-in Spark functions are used, and no text is shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.storage.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A Java regular expression for one part of a credential. It must not match the empty string.

    A match is strong if its capture ``group`` has at least ``strong_from`` characters, and weak otherwise.
    Without ``strong_from`` every match is weak. A corroborated weak match is reported as ``linked_<role>``.

    ``cues`` are literal strings used as a prefilter: every matching text must contain at least one. Checking them
    is much cheaper than trying the regex at every position. Without cues, the regex runs on all texts.
    """

    kind: str
    role: str | None
    pattern: str
    strong_from: int | None = None
    group: int = 0
    cues: tuple[str, ...] = ()


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_PATTERN = rf"(?i)(user(_?name)?|login|client_?id|account){_ASSIGNMENT_OPERATOR}[A-Za-z0-9@_.-]+"
_SERVER_PATTERN = rf"(?i)(host(name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.-]++(?!://)(:\d+)?"
# The userinfo components of a URL such as scheme://user:password@host.
_USER = r"[^\s:/@]{1,64}"
_PASSWORD = r"[^\s/@]{1,256}"
_SIGNS, _SCHEME = (":", "="), ("://",)
DETECTORS = (
    Detector("assign", SECRET, _SECRET_ASSIGNMENT_PATTERN, 8, 2, cues=_SIGNS),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", 16, cues=("AKIA",)),
    Detector("hex", SECRET, r"[0-9a-f]{32,}", 32),
    Detector(
        "key",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    ),
    Detector("account", IDENTIFIER, _ACCOUNT_PATTERN, cues=_SIGNS),
    Detector(
        "address",
        ENDPOINT,
        rf"""[a-z][a-z0-9+]{{1,15}}+://(?!{_USER}:{_PASSWORD}@)[^\s"'<>]+""",
        cues=_SCHEME,
    ),
    Detector("server", ENDPOINT, _SERVER_PATTERN, cues=_SIGNS),
    Detector(
        "url_user", IDENTIFIER, rf"(?<=://){_USER}(?=:{_PASSWORD}@)", cues=_SCHEME
    ),
    Detector(
        "url_password", SECRET, rf"(?<=:)(?<=://{_USER}:){_PASSWORD}(?=@)", cues=_SCHEME
    ),
    Detector(
        "url_host",
        ENDPOINT,
        rf"""(?<=@)(?<=://{_USER}:{_PASSWORD}@)[^\s"'<>]+""",
        cues=_SCHEME,
    ),
)

# A scope ends at a blank line or at a section header in a config file.
_SCOPE_END = Detector(
    "scope", None, r"\n[\x20\t\r]*+(\n|\[[\w .-]{1,64}\])", cues=("\n",)
)


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_distance: int = 256
) -> DataFrame:
    """Scan ``docs`` for credentials, returning ``doc_id`` and ``findings`` for each input row.

    A finding has ``start``, ``end``, ``kind`` and ``strong``. Positions are zero-based code point offsets
    with an exclusive end. Findings are sorted by start, then by detector order. Each detector returns
    its leftmost non-overlapping matches; matches from different detectors may overlap.

    A weak candidate needs a corroborating match in the same scope, at most ``max_distance`` code points away
    and not overlapping it. That match must have a different role, and either it is strong or one of the two
    is a secret. So a username next to an address is not reported, but a short password next to either is.

    Null and empty texts have no findings, and long texts are not truncated. Each row is scanned
    independently, even if its id is null or duplicated. Empty input produces an empty result.
    """
    scanned = materialize(_run_detectors(docs, detectors), "secret-matches")
    matches = _locate_matches(scanned, detectors)
    reported = matches.where("strong").unionByName(
        _find_corroborated_candidates(matches, max_distance)
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "detector", "end", "kind", "strong"))
    )
    findings = reported.groupBy("row").agg(
        F.transform(
            sorted_findings, lambda finding: finding.dropFields("detector")
        ).alias("findings")
    )
    doc_findings = scanned.select("row", "doc_id").join(findings, "row", "left")
    return doc_findings.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _run_detectors(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Assign row ids and record the length and preceding gap of each detector's matches."""
    matches = F.array(
        *(_matches(F.col("text"), detector) for detector in (*detectors, _SCOPE_END))
    )
    texts = docs.select(columns.doc_id(), columns.text())
    return texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")
    )


def _matches(text: Column, detector: Detector) -> Column:
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def measure_segment(segment: Column) -> Column:
        is_strong = F.coalesce(
            F.length(segment["value"]) >= F.lit(detector.strong_from), F.lit(False)
        )
        lengths = F.length(segment["gap"]).alias("gap"), F.length(
            segment["match"]
        ).alias("length")
        return F.struct(*lengths, is_strong.alias("strong"))

    passes_prefilter = reduce(
        or_, map(text.contains, detector.cues), F.lit(not detector.cues)
    )
    return F.when(
        passes_prefilter & text.rlike(detector.pattern),
        F.transform(segments, measure_segment),
    )


def _locate_matches(scanned: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match, with its position, its scope and the kind it would be reported as."""
    matches = (
        scanned.select("row", F.posexplode("matches").alias("detector", "found"))
        .select("row", "detector", F.posexplode("found").alias("number", "match"))
        .select("row", "detector", "number", "match.*")
        .where("length IS NOT NULL")
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "detector").orderBy("number")
    )
    role = F.get(F.lit([detector.role for detector in detectors]), "detector")
    kind = F.get(F.lit([detector.kind for detector in detectors]), "detector")
    with_positions = matches.repartition("row").withColumns({"end": end, "role": role})
    with_positions = with_positions.withColumn("start", F.col("end") - F.col("length"))
    scope = F.count_if(F.isnull("role")).over(
        Window.partitionBy("row").orderBy("start")
    )
    reported_kind = F.when(F.col("strong"), kind).otherwise(
        F.concat(F.lit("linked_"), "role")
    )
    scoped_matches = with_positions.withColumns(
        {"scope": scope, "kind": reported_kind}
    ).where("role IS NOT NULL")
    return scoped_matches.select(
        "row", "scope", "start", "end", "detector", "role", "kind", "strong"
    )


def _find_corroborated_candidates(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak candidates that have a corroborating match nearby.

    The range join uses position bins about ``max_distance`` wide, so each candidate is compared only with
    the few matches near it, regardless of how many the document has.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        lower = f"greatest(start - {margin}, 0)"
        upper = f"(`end` + {margin})"
        bin_expr = f"explode(sequence({lower} DIV {max_distance + 1}, {upper} DIV {max_distance + 1}))"
        return df.withColumn("stretch", F.expr(bin_expr))

    join_condition = F.expr(
        f"""weak.row = other.row AND weak.scope = other.scope AND weak.stretch = other.stretch
        AND greatest(other.start - weak.`end`, weak.start - other.`end`) BETWEEN 0 AND {max_distance}
        AND weak.role != other.role AND (other.strong OR '{SECRET}' IN (weak.role, other.role))"""
    )
    weak = explode_bins(matches.where("NOT strong"), max_distance).alias("weak")
    return (
        weak.join(explode_bins(matches, 0).alias("other"), join_condition, "left_semi")
        .drop("stretch")
        .distinct()
    )
