"""Client contact details for mailing lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.values import fill_nulls_with_zero
from hailstone.operators.skew import skew_join_totals
from hailstone.sources.tables import RideTables, Source, load_tables

# Placeholder for a missing email address.
UNKNOWN_EMAIL = "unknown"


def get_client_contacts(tables: RideTables) -> DataFrame:
    """Return each client's ``client_id``, ``name`` and ``email``, skipping null name parts."""
    return tables["client"].select(
        "client_id",
        F.concat_ws(" ", "firstname", "surname").alias("name"),
        F.coalesce("email", F.lit(UNKNOWN_EMAIL)).alias("email"),
    )


def shared_email_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the accounts that share an email address, so campaigns can deduplicate recipients.

    Addresses are trimmed and lowercased before comparison. The ``main_client_id`` of an address is
    the account with the most requests, with ties broken by the smallest id.
    """
    tables = load_tables(spark, source)
    request_count = F.count_distinct("request_id").alias("requests")
    accounts = (
        tables["client"]
        .join(
            tables["request"].groupBy("client_id").agg(request_count),
            "client_id",
            "left",
        )
        .select(
            F.lower(F.trim("email")).alias("mailbox"),
            "client_id",
            *fill_nulls_with_zero("requests")
        )
        .where(F.col("mailbox") != "")
    )
    mailboxes = accounts.groupBy("mailbox").agg(
        F.count("*").alias("accounts"),
        F.min_by("client_id", F.struct(-F.col("requests"), "client_id")).alias(
            "main_client_id"
        ),
    )
    return skew_join_totals(accounts, mailboxes.where(F.col("accounts") > 1), "mailbox")
