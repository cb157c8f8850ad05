"""Digests of each staged record's source rows, used to detect changes between extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.differences import compute_group_digests, row_hash
from casemart.operators.grouping import union_all
from casemart.plans import records
from casemart.plans.columns import (
    CASE_ID_COLUMNS,
    CLIENT_KEY,
    ENQUIRY_KEY,
    FACT_ACTIONS,
    CONTACT_SOURCE_COLUMNS,
    CLIENT_ID_COLUMNS,
)
from casemart.sources.extracts import Extracts

SOURCE_DIGESTS = "source_digests"
# Key column of each staging table that has per-record digests.
DIGEST_KEY_BY_TABLE = {"enquiries": ENQUIRY_KEY, "clients": CLIENT_KEY}
# A digest is identified by its staging table name and whichever key column applies to that table.
DIGEST_KEYS = ("staged", *DIGEST_KEY_BY_TABLE.values())


def compute_source_digests(extracts: Extracts) -> DataFrame:
    """Compute one ``digest`` per case and per client.

    A digest changes whenever its staged rows could change. It ignores source row order and rows that are
    already deleted. A case digest also covers the case's contacts, the office of the staff who logged them,
    and its live clients; its ``n_rows`` is the number of fact rows they produce.
    """

    def hash_rows(name: str, df: DataFrame, key: str) -> DataFrame:
        digest_columns = F.lit(name).alias("source"), row_hash(df.columns).alias(
            "digest"
        )
        return df.where(F.col(key).isNotNull()).select(key, *digest_columns)

    def hash_tables(id_columns: Mapping[str, str], key: str) -> list[DataFrame]:
        return [
            hash_rows(
                name,
                extracts.live_rows(name).withColumnRenamed(id_columns[name], key),
                key,
            )
            for name in id_columns
        ]

    detail_id_columns = {
        name: column
        for name, column in CASE_ID_COLUMNS.items()
        if name not in ("contacts", "case_client_link")
    }
    case_hashes = [
        hash_rows(
            "actions",
            records.action_records(extracts, {*FACT_ACTIONS, *CONTACT_SOURCE_COLUMNS}),
            ENQUIRY_KEY,
        ),
        hash_rows("links", records.get_linked_clients(extracts), ENQUIRY_KEY),
        *hash_tables(detail_id_columns, ENQUIRY_KEY),
    ]
    fact_count = F.expr(
        "count_if(source = 'actions') * count_if(source = 'links') * count_if(source = 'cases')"
    )
    case_digests = compute_group_digests(
        union_all(case_hashes), [ENQUIRY_KEY], fact_count.alias("facts")
    )
    digests_by_table = {
        "enquiries": case_digests.selectExpr(ENQUIRY_KEY, "facts AS n_rows", "digest"),
        "clients": compute_group_digests(
            union_all(hash_tables(CLIENT_ID_COLUMNS, CLIENT_KEY)), [CLIENT_KEY]
        ).drop("n_rows"),
    }
    return union_all(
        df.withColumn("staged", F.lit(name)) for name, df in digests_by_table.items()
    )
