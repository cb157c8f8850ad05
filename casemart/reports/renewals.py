"""Report on clients whose immigration status is about to expire."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import splittable_join
from casemart.plans import records
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY
from casemart.plans.staging import cast_references_to_string, parse_free_text_date
from casemart.plans.star import SourceStar
from casemart.vocabulary import REGULATED

_ON_ENQUIRY = "current_status_expiry_date"
_ON_CLIENT = "client_immigration_status_expiry_date"


def expiring_statuses(
    star: SourceStar, report_day: date, notice_days: int
) -> DataFrame:
    """Return served clients whose latest recorded expiry date is 0 to ``notice_days`` days after ``report_day``.

    Dates come from the client record and all of the client's enquiries, so a renewal recorded on any of them
    excludes the client. ``enquiry_reference`` is the highest enquiry key with that expiry date, if any.
    ``open_iaa_enquiries`` shows whether regulated advice is already in progress.
    """
    enquiries_df = star.enquiries(
        [ENQUIRY_KEY, _ON_ENQUIRY, "enquiry_closed_date", "is_iaa"]
    )
    is_open_iaa = (F.col("is_iaa") == REGULATED) & F.col("enquiry_closed_date").isNull()
    by_client_df = (
        splittable_join(
            records.get_case_links(star.extracts).distinct(), enquiries_df, ENQUIRY_KEY
        )
        .groupBy(CLIENT_KEY)
        .agg(
            F.max(F.struct(_ON_ENQUIRY, ENQUIRY_KEY)).alias("latest"),
            F.count_if(is_open_iaa).alias("under_way"),
        )
    )
    latest = F.col("latest")
    expiry = F.col("expiry_date")
    clients_df = records.client_records(star.extracts, [_ON_CLIENT]).join(
        by_client_df, CLIENT_KEY
    )
    expiry_df = clients_df.withColumn(
        "expiry_date",
        F.greatest(latest[_ON_ENQUIRY], parse_free_text_date(_ON_CLIENT, star.options)),
    )
    worklist_df = expiry_df.select(
        CLIENT_KEY,
        expiry,
        F.datediff(expiry, F.lit(report_day)).alias("days_left"),
        F.when(latest[_ON_ENQUIRY] == expiry, latest[ENQUIRY_KEY]).alias(ENQUIRY_KEY),
        F.col("under_way").alias("open_iaa_enquiries"),
    )
    return cast_references_to_string(
        worklist_df.where(F.col("days_left").between(0, notice_days))
    )
