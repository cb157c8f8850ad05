"""Data quality reports for client records, including who can correct them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.bands import record_era
from casemart.measures.report import evaluate
from casemart.plans.columns import CLIENT_KEY
from casemart.plans.staging import cast_references_to_string
from casemart.plans.star import Star
from casemart.vocabulary import DEMOGRAPHIC_FIELDS, INVALID, MISSING, SENTINELS


def client_summary(star: Star) -> DataFrame:
    """Count clients with a missing demographic field and clients with an invalid one."""
    measures = [
        "total_records_assessed",
        "client_missing_entries",
        "client_invalid_entries",
        "client_dq_issues_pct",
    ]
    return evaluate(star, measures)


def postcode_summary(star: Star) -> DataFrame:
    """Count the distinct raw postcodes that passed and failed validation."""
    measures = {
        "postcodes_assessed": "postcodes_assessed",
        "postcodes_ok": "dq_ok_postcode",
        "postcode_errors": "dq_error_postcode",
        "postcode_error_pct": "pct_dq_error_postcode",
    }
    return evaluate(star, measures)


def errors_by_staff(star: Star) -> DataFrame:
    """Count demographic and postcode errors by the staff member who registered the client."""
    measures = {
        "clients": "total_records_assessed",
        "client_dq_errors": "client_dq_errors_by_staff",
        "postcode_dq_errors": "postcode_dq_errors_by_staff",
    }
    return evaluate(star, measures, by=["client_added_by"]).toDF("name", *measures)


def by_field_and_era(star: Star) -> DataFrame:
    """Count clean, missing, invalid and unmapped values by field and data entry era."""
    fields = [*DEMOGRAPHIC_FIELDS, "postcode"]
    value = F.col("value")
    return (
        star.clients(["client_added_date", *fields])
        .withColumn("era", record_era(F.col("client_added_date")))
        .unpivot("era", fields, "field", "value")
        .groupBy("field", "era")
        .agg(
            F.count_if(~value.isin(*SENTINELS)).alias("clean"),
            F.count_if(value == MISSING).alias("missing"),
            F.count_if(value == INVALID).alias("invalid"),
            F.count_if(value.isNull()).alias("unmapped"),
        )
    )


def needing_correction(star: Star) -> DataFrame:
    """List clients with missing or invalid fields, including the field names and who registered the client."""

    def concat_matching_fields(sentinel: str) -> Column:
        return F.concat_ws(
            ",", *(F.when(F.col(f) == sentinel, f) for f in DEMOGRAPHIC_FIELDS)
        )

    clients_df = star.clients(
        [CLIENT_KEY, "client_added_by", *DEMOGRAPHIC_FIELDS]
    ).select(
        CLIENT_KEY,
        "client_added_by",
        concat_matching_fields(MISSING).alias("missing_fields"),
        concat_matching_fields(INVALID).alias("invalid_fields"),
    )
    return cast_references_to_string(
        clients_df.where("missing_fields != '' OR invalid_fields != ''")
    )
