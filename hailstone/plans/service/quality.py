"""Data quality checks to run on the raw tables before relying on a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.ratings import is_valid_rating
from hailstone.operators.facts import union_by_name
from hailstone.operators.profile import profile_columns
from hailstone.plans.rides import STAGE_COLUMN_RENAMES, rides
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.scratch import new_scratch_path
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import RideTables, Source, load_tables

# Each entry is (problem label, referencing table, foreign key column, referenced table).
FOREIGN_KEY_CHECKS = [
    ("unknown_client", "request", "client_id", "client"),
    ("unknown_driver", "dispatch", "driver_id", "driver"),
    ("unknown_place", "request", "source", "place"),
    ("unknown_place", "request", "destination", "place"),
]


def input_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, nulls and distinct values of every input column, including duplicate rows."""
    tables = load_tables(spark, source)
    return profile_columns({name: tables[name] for name in SCHEMAS})


def billing_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return rides whose drop-off and billing records do not reconcile."""
    status = (
        F.when(~F.col("has_billed"), "unbilled")
        .when(~F.col("has_dropoff"), "no_dropoff")
        .when(F.isnull("amount"), "no_amount")
    )
    return (
        rides(
            load_tables(spark, source),
            "has_dropoff",
            "dropoff_ts",
            "has_billed",
            "amount",
        )
        .select("request_id", status.alias("status"), "dropoff_ts", "amount")
        .where(F.isnotnull("status"))
    )


def ride_integrity_check(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write and return the integrity violations of each ride.

    Checks for missing stages, unknown foreign keys, out-of-order timestamps and invalid values.
    """
    tables = load_tables(spark, source)
    violations_table = StoredTable(
        spark, output or new_scratch_path(spark, "integrity")
    )
    violations_table.replace(
        _find_lifecycle_violations(tables).union(_find_foreign_key_violations(tables))
    )
    return violations_table.read()


def _find_lifecycle_violations(tables: RideTables) -> DataFrame:
    has_stage = {stage: F.col(f"has_{stage}") for stage in STAGE_COLUMN_RENAMES}

    def is_invalid_rating(column: str) -> Column:
        return F.isnull(column) | ~is_valid_rating(column)

    checks = {
        "no_request": ~has_stage["request"],
        "no_dispatch": (has_stage["pickup"] | has_stage["dropoff"])
        & ~has_stage["dispatch"],
        "no_pickup": has_stage["dropoff"] & ~has_stage["pickup"],
        "pickup_before_request": F.col("pickup_ts") < F.col("requested_at"),
        "dropoff_before_pickup": F.col("dropoff_ts") < F.col("pickup_ts"),
        "no_amount": has_stage["billed"] & F.isnull("amount"),
        "bad_rating": (has_stage["driverrating"] & is_invalid_rating("driver_rating"))
        | (has_stage["clientrating"] & is_invalid_rating("client_rating")),
    }
    violations = F.array(
        *[F.when(condition, problem) for problem, condition in checks.items()]
    )
    columns = [
        "requested_at",
        "pickup_ts",
        "dropoff_ts",
        "amount",
        "driver_rating",
        "client_rating",
    ]
    return (
        rides(tables, *columns, *[f"has_{stage}" for stage in STAGE_COLUMN_RENAMES])
        .select("request_id", F.explode(violations).alias("problem"))
        .where(F.isnotnull("problem"))
    )


def _find_foreign_key_violations(tables: RideTables) -> DataFrame:
    def find_orphans(
        problem: str, table: str, column: str, referenced_table: str
    ) -> DataFrame:
        keys_df = tables[referenced_table].select(
            F.col(SCHEMAS[referenced_table].names[0]).alias(column)
        )
        orphans_df = tables[table].join(keys_df, column, "left_anti")
        return orphans_df.select("request_id", F.lit(problem).alias("problem"))

    return union_by_name(
        find_orphans(*check) for check in FOREIGN_KEY_CHECKS
    ).distinct()
