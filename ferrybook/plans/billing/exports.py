"""Read the billing system's bulk subscription export and reconcile it with the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.sources.files import open_files, read_csv_by_header

# Maps each export header to its target column name and type.
EXPORT_LABELS = {
    "account": ("account_id", "bigint"),
    "id": ("subscription_id", "bigint"),
    "payment_method": ("payment_method_id", "bigint"),
    "last_failed": ("last_failed", "timestamp_ntz"),
    "contract_effective_date": ("contract_effective_date", "date"),
    "status": ("status", "string"),
}
COMPARED_COLUMNS = ("account_id", "contract_effective_date", "status")


def read_subscription_export(
    spark: SparkSession, location: str, prefix: str = ""
) -> DataFrame:
    """Read the CSV export files into one typed row per line, regardless of column order."""
    return read_csv_by_header(open_files(spark, location, prefix), ",", EXPORT_LABELS)


def reconcile(export: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions missing from either side or mismatched on any export row, with the mismatched fields.

    A mismatch exists if and only if the min or max exported value differs from the stored one, so each
    subscription's export rows are aggregated to those two values before the join.
    """
    min_max_aggs = [
        F.array(F.min(F.struct(name)), F.max(F.struct(name))).alias(f"exported_{name}")
        for name in COMPARED_COLUMNS
    ]
    grouped_export = export.dropna(subset="subscription_id").groupBy("subscription_id")
    stored = subscriptions.select(
        "subscription_id", *COMPARED_COLUMNS, F.lit(True).alias("stored")
    )
    joined = stored.join(
        grouped_export.agg(F.count("*").alias("export_lines"), *min_max_aggs),
        "subscription_id",
        "full",
    )

    mismatched_fields = [
        F.when(F.col(f"exported_{name}") != F.array_repeat(F.struct(name), 2), name)
        for name in COMPARED_COLUMNS
    ]
    finding = (
        F.when(F.isnull("export_lines"), "missing_in_export")
        .when(F.isnull("stored"), "missing_in_table")
        .when(F.col("fields") != "", "different")
    )
    findings = joined.withColumn(
        "fields", F.concat_ws(",", *mismatched_fields)
    ).withColumn("finding", finding)
    return findings.dropna(subset="finding").select(
        "subscription_id",
        "finding",
        F.zeroifnull("export_lines").alias("export_lines"),
        F.when(F.col("finding") == "different", F.col("fields")).alias("fields"),
    )
