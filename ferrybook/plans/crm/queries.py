"""CRM jobs that run against a directory of the standard tables."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.payloads import crm_fields, json_object
from ferrybook.operators.fields import lower_case_names, union_by_name
from ferrybook.plans import dry_run
from ferrybook.plans.contacts.feed import TRACKED_FIELDS, get_latest_versions
from ferrybook.plans.crm.changes import build_changed_payloads
from ferrybook.plans.crm.described import export_described
from ferrybook.plans.crm.export import (
    export_object,
    build_field_catalog,
    parse_object_records,
    to_epoch_seconds,
    with_fetch_time,
)
from ferrybook.plans.crm.publish import (
    CrmObject,
    last_sent_field_names,
    publish_bulk,
    publish_records,
)
from ferrybook.sinks.outcomes import OutcomeLog
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.stored_sql import StoredQuery
from ferrybook.warehouse import Warehouse

STORED_DIR = Path(__file__).parent / "stored"

ACCOUNT_LOOKUP = {"account__r": "account_number__c"}
ACCOUNT = CrmObject("Account", "account_number__c")
CONTACT = CrmObject(
    "Contact", "external_id__c", protected=["phone"], lookups=ACCOUNT_LOOKUP
)
INVOICE = CrmObject(
    "Invoice__c", "invoice_number", protected=["memo"], lookups=ACCOUNT_LOOKUP
)
OPPORTUNITY_FIELDS = """
    Id string, Name string, Amount decimal(18,2), Seats__c bigint, IsWon boolean, CloseDate string,
    CreatedDate string, LegacyDate__c string, Description string"""
TIME_COLUMNS = ("closedate", "createddate", "legacydate__c")
VALUE_COLUMNS = """
    object_name string, record_id string, field_no int, column_name string, field_type string, text_value string,
    number_value double, boolean_value boolean"""


def publish_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run one upsert per contact and return each payload field with the contact's outcome."""
    Dataset(spark, sf_dir).expose("contacts")
    log = OutcomeLog(Warehouse.scratch(spark).table("contact_outcomes"))
    keys = ["contact_id", "external_id__c"]
    outcomes = publish_records(
        StoredQuery(STORED_DIR / "contacts.sql"), CONTACT, keys, dry_run.crm, log
    )
    return _explode_body_fields(outcomes).select(
        "contact_id", "field", "value", "external_id__c", "status"
    )


def publish_objects_bulk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run a bulk upsert and return each invoice's batch, route, outcome and last sent field names."""
    Dataset(spark, sf_dir).expose("invoices", "billing_accounts")
    log = OutcomeLog(Warehouse.scratch(spark).table("invoice_outcomes"))
    query = StoredQuery(STORED_DIR / "invoices.sql")
    outcomes = publish_bulk(
        query, INVOICE, ["invoice_id"], dry_run.crm_field_lengths, log
    )
    fields = F.array_join(F.sort_array(last_sent_field_names()), ",")
    return outcomes.select(
        "invoice_id", "batch_no", "route", "status", fields.alias("fields")
    )


def publish_changes_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store sparse payloads built from the change feed and return the changed contact fields."""
    dataset = Dataset(spark, sf_dir)
    latest_df = get_latest_versions(dataset["contact_updates"])
    payloads = build_changed_payloads(
        latest_df, dataset["contacts"], "contact_id", TRACKED_FIELDS, CONTACT
    )
    stored_payloads = (
        Warehouse.scratch(spark).table("contact_payloads").replace(payloads).read()
    )
    return stored_payloads.select("contact_id", F.inline("changes"), "is_new")


def describe_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each CRM object's fields from its latest describe response."""
    return build_field_catalog(Dataset(spark, sf_dir)["api_pages"])


def export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all opportunities as CSV and read them back."""
    return _export_opportunities(spark, sf_dir, "csv")


def export_json_array(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all opportunities as one JSON array per file and read them back."""
    return _export_opportunities(spark, sf_dir, "json")


def export_ndjson(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all opportunities as NDJSON with epoch timestamps and read them back with time columns as strings."""
    records = _export_opportunities(
        spark, sf_dir, "ndjson", times_as_epoch=True, fetched_at="2025-01-01"
    )
    return records.withColumns(
        {name: F.col(name).cast("string") for name in TIME_COLUMNS}
    )


def export_described_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the described fields of all CRM records as NDJSON, read them back and unpivot to one row per value."""
    result = export_described(
        Dataset(spark, sf_dir)["api_pages"], Warehouse.scratch(spark).path("objects")
    )
    unpivoted = [
        _unpivot_records(export.read(spark), result.fields[name])
        for name, export in result.exports.items()
    ]
    return union_by_name([spark.createDataFrame([], VALUE_COLUMNS), *unpivoted])


def push_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run one upsert per account and return each request path and outcome."""
    Dataset(spark, sf_dir).expose("billing_accounts")
    log = OutcomeLog(Warehouse.scratch(spark).table("account_outcomes"))
    outcomes = publish_records(
        StoredQuery(STORED_DIR / "accounts.sql"),
        ACCOUNT,
        ["account_id"],
        dry_run.crm,
        log,
    )
    return outcomes.select("account_id", "path", "route", "status")


def push_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run upserts in batches of 200 and return each contact's batch, route and outcome."""
    Dataset(spark, sf_dir).expose("contacts")
    log = OutcomeLog(Warehouse.scratch(spark).table("contact_outcomes"))
    outcomes = publish_bulk(
        StoredQuery(STORED_DIR / "contacts.sql"),
        CONTACT,
        ["contact_id"],
        dry_run.crm,
        log,
        200,
    )
    return outcomes.select("contact_id", "batch_no", "route", "status")


def omit_protected_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contact's name and phone payload fields, including null names but omitting null phones."""
    return _payload_fields(Dataset(spark, sf_dir)["contacts"], "full_name", "phone")


def lookup_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the payload field that sets or clears each contact's account lookup."""
    return _payload_fields(Dataset(spark, sf_dir)["contacts"], "account__r")


def object_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all landed opportunities using the declared schema."""
    return parse_object_records(Dataset(spark, sf_dir)["api_pages"], OPPORTUNITY_FIELDS)


def normalize_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all opportunities with the lowercase column names used in exports."""
    return lower_case_names(object_scan(spark, sf_dir))


def stamp_fetch_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all opportunities with a fetch timestamp of 2025-01-01."""
    return with_fetch_time(normalize_columns(spark, sf_dir), "2025-01-01")


def epoch_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return opportunity time columns as strings: epoch seconds if the whole column parses, otherwise unchanged."""
    converted_df, _ = to_epoch_seconds(normalize_columns(spark, sf_dir), TIME_COLUMNS)
    return converted_df.select(
        "id", *[F.col(name).cast("string") for name in TIME_COLUMNS]
    )


def _unpivot_records(df: DataFrame, fields: Sequence[Row]) -> DataFrame:
    df = df.toDF(*[f"field_{field.field_no}" for field in fields])
    cells, record_id = [], F.lit(None)
    for field, (name, type_name) in zip(fields, df.dtypes):
        record_id = F.col(name) if field.column_name == "id" else record_id
        type_groups = (["string"], ["bigint", "double"], ["boolean"])
        values = [
            F.col(name) if type_name in type_group else F.lit(None)
            for type_group in type_groups
        ]
        cells.append(
            [
                *map(F.lit, (field.field_no, field.column_name, field.field_type)),
                *values,
            ]
        )
    rows = [
        F.struct(F.lit(fields[0].object_name), record_id, *cell).cast(
            f"struct<{VALUE_COLUMNS}>"
        )
        for cell in cells
    ]
    return df.select(F.inline(F.array(*rows)))


def _payload_fields(contacts: DataFrame, *columns: str) -> DataFrame:
    body = json_object(
        crm_fields(contacts.select(*columns).schema, CONTACT.protected, CONTACT.lookups)
    )
    return _explode_body_fields(contacts.withColumn("body", body)).select(
        "contact_id", "field", "value"
    )


def _explode_body_fields(df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per ``field`` and ``value``, flattening nested lookups with dot notation."""
    exploded_df = df.select("*", F.explode(F.from_json("body", "map<string,string>")))
    lookup = F.when(
        F.col("key").isin(*ACCOUNT_LOOKUP), F.from_json("value", "map<string,string>")
    )
    return exploded_df.select(
        "*", F.explode_outer(lookup).alias("inner_key", "inner_value")
    ).withColumns(
        {
            "field": F.concat_ws(".", "key", "inner_key"),
            "value": F.coalesce("inner_value", "value"),
        }
    )


def _export_opportunities(
    spark: SparkSession, sf_dir: str, format_name: str, **time_options: object
) -> DataFrame:
    pages = Dataset(spark, sf_dir)["api_pages"]
    folder = Warehouse.scratch(spark).path("opportunities")
    options = {"all_pages": True, **time_options}
    return export_object(
        pages, "Opportunity", OPPORTUNITY_FIELDS, folder, format_name, **options
    ).read(spark)
