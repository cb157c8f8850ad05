"""A data mart for advice casework on Apache Spark.

It denormalises the tables of a casework system, cleans their free-text values, publishes a star
schema, and reports on it.
"""

from casemart.functions.conditions import any_column_equals, between, none_of, one_of
from casemart.measures.catalog import MEASURES
from casemart.measures.report import evaluate
from casemart.options import Options
from casemart.plans.jobs import refresh_model
from casemart.plans.star import SourceStar, Star, StoredStar, open_star
from casemart.session import build_session
from casemart.sources.extracts import Extracts
from casemart.storage.store import Store

__all__ = [
    "MEASURES",
    "Extracts",
    "Options",
    "SourceStar",
    "Star",
    "Store",
    "StoredStar",
    "any_column_equals",
    "between",
    "build_session",
    "evaluate",
    "none_of",
    "one_of",
    "open_star",
    "refresh_model",
]
