"""CLI commands for scheduled jobs. Each parameter maps to an option; tables are referenced by catalog name."""

import pkgutil
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.text import PASSTHROUGH, LOSSY_PROFILES, TextProfile
from ferrybook.plans.billing.bill_runs import send_billing_actions, run_billing
from ferrybook.plans.billing.delinquency import (
    BILLING_TABLE_NAMES,
    DEFAULT_RULE,
    BillingTables,
    DelinquencyRule,
    store_plan,
)
from ferrybook.plans.billing.requests import send_actions
from ferrybook.plans.billing.sync import sync_billing_object
from ferrybook.plans.contacts import feed, files
from ferrybook.plans.crm.described import export_described
from ferrybook.plans.crm.export import export_object
from ferrybook.plans.crm.publish import CrmObject, publish_bulk, publish_records
from ferrybook.plans.extraction.balanced import extract_balanced
from ferrybook.plans.extraction.incremental import (
    fetch_and_sync_billing,
    fetch_and_sync_resource,
)
from ferrybook.plans.marketing.publish import publish_query
from ferrybook.plans.prospects.sync import sync_resource_table
from ferrybook.plans.reports import attachments
from ferrybook.plans.reports.bulk_load import LineFormat, copy_into
from ferrybook.plans.reports.mailing import MailingConfig, send_query_reports
from ferrybook.plans.reports.unloading import unload_query
from ferrybook.plans.scoring.service import query_with_scorer, score_query
from ferrybook.plans.surveys.answers import sync_answers
from ferrybook.plans.surveys.catalog import sync_catalog
from ferrybook.plans.webinars import refresh
from ferrybook.plans.webinars.sync import sync_webinar_tables
from ferrybook.sinks import loads
from ferrybook.sinks.gathered import BufferedTable
from ferrybook.sinks.ledger import upsert_with_ledger
from ferrybook.sinks.outcomes import OutcomeLog, log_outcome_counts
from ferrybook.sinks.snapshots import SnapshotHistory
from ferrybook.sinks.table import Table
from ferrybook.sinks.unload import TextFormat
from ferrybook.sources import endpoints, stored_sql
from ferrybook.sources.listing import ListingClient
from ferrybook.sources.service_table import ServiceTable
from ferrybook.sources.stored_sql import StoredQuery
from ferrybook.streaming.history import sync_history
from ferrybook.warehouse import Warehouse


def query(spark: SparkSession, name: str, data: str, output: str = "") -> None:
    """Run a query, such as billing.receivables_aging, on a directory of the standard tables; show or save the result."""
    domain, _, function_name = name.partition(".")
    package = "ferrybook" if domain == "streaming" else "ferrybook.plans"
    result_df: DataFrame = pkgutil.resolve_name(
        f"{package}.{domain}.queries:{function_name}"
    )(spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def plan_nonpayment(
    spark: SparkSession,
    database: str,
    plan: str,
    min_failures: int = DEFAULT_RULE.min_failures,
    customer_type: str = DEFAULT_RULE.customer_type,
) -> None:
    """Store an action plan for the delinquent accounts in a database's billing tables. No requests are sent."""
    billing_tables = BillingTables(
        *[spark.table(f"{database}.{name}") for name in BILLING_TABLE_NAMES]
    )
    store_plan(
        billing_tables, Table(spark, plan), DelinquencyRule(min_failures, customer_type)
    )


def deliver_plan(
    spark: SparkSession, plan: str, transport: str, outcomes: str, run_id: str
) -> None:
    """Send a stored plan to the billing system through a transport, given as module:function."""
    outcome_log = OutcomeLog(Table(spark, outcomes), run_id)
    log_outcome_counts(
        send_actions(
            Table(spark, plan).read(), pkgutil.resolve_name(transport), outcome_log
        ),
        plan,
    )


def bill_run(
    spark: SparkSession,
    schedules: str,
    invoices: str,
    actions: str,
    transport: str = "",
) -> None:
    """Store requests for due bill runs and credits for completed ones, and send them if a transport is given."""
    run_billing(spark.table(schedules), spark.table(invoices), Table(spark, actions))
    if transport:
        log_outcome_counts(
            send_billing_actions(
                Table(spark, actions), pkgutil.resolve_name(transport)
            ),
            actions,
        )


def sync_files(
    spark: SparkSession,
    location: str,
    target: str,
    key: str,
    delimiter: str = ",",
    prefix: str = "",
    profile: str = "",
    gather: bool = False,
) -> None:
    """Upsert delimited files into a table in file order. With --gather, buffer them until there is enough to merge."""
    files.sync_files(
        location,
        delimiter,
        _get_target_table(spark, target, key, gather),
        key,
        prefix,
        _get_text_profile(profile),
    )


def settle(spark: SparkSession, target: str, key: str) -> None:
    """Merge buffered loads into the target table."""
    BufferedTable(Table(spark, target), [key]).settle()


def lay_out(spark: SparkSession, source: str, target: str, key: str) -> None:
    """Load source rows into a table, range-partitioned by merge key so later loads rewrite only the affected ranges."""
    Table(spark, target).lay_out(Table(spark, source).read(), key)


def fetch_resource(
    spark: SparkSession,
    resource: str,
    runs: str,
    transport: str,
    target: str,
    key: str,
    fields: Sequence[str],
    links: Sequence[str] = (),
    profile: str = "",
) -> None:
    """Fetch a JSON:API resource for each new run_id in the runs table, and upsert it into the target table."""
    transport_fn = pkgutil.resolve_name(transport)
    table = Table(spark, target)
    fetch_and_sync_resource(
        resource,
        spark.table(runs),
        transport_fn,
        table,
        key,
        fields,
        links,
        _get_text_profile(profile),
    )


def fetch_billing(
    spark: SparkSession,
    query: str,
    runs: str,
    transport: str,
    target: str,
    key: str,
    fields: Sequence[str],
    profile: str = "",
    rest: bool = False,
    gather: bool = False,
) -> None:
    """Query the billing system's SOAP or REST API for each new run_id, and upsert the complete result sets."""
    transport_fn = pkgutil.resolve_name(transport)
    table = _get_target_table(spark, target, key, gather)
    fetch_and_sync_billing(
        query,
        spark.table(runs),
        transport_fn,
        table,
        key,
        fields,
        _get_text_profile(profile),
        rest=rest,
    )


def sync_resource(
    spark: SparkSession,
    pages: str,
    resource: str,
    target: str,
    key: str,
    fields: Sequence[str],
    links: Sequence[str] = (),
    profile: str = "",
    runs: Sequence[str] = (),
) -> None:
    """Flatten a JSON:API resource's landed pages for the given runs (default: all), and upsert them into a table."""
    pages_df = _read_landed_pages(spark, pages, runs)
    sync_resource_table(
        pages_df,
        resource,
        Table(spark, target),
        key,
        fields,
        _get_text_profile(profile),
        links,
    )


def sync_billing(
    spark: SparkSession,
    pages: str,
    endpoint: str,
    target: str,
    key: str,
    fields: Sequence[str],
    xml: bool = False,
    profile: str = "",
    runs: Sequence[str] = (),
    gather: bool = False,
) -> None:
    """Upsert a billing query's landed JSON or XML results for the given runs (default: all) into a table."""
    source = (
        endpoints.soap_query(endpoint, tuple(fields))
        if xml
        else replace(endpoints.INVOICE_QUERY, name=endpoint)
    )
    table = _get_target_table(spark, target, key, gather)
    sync_billing_object(
        _read_landed_pages(spark, pages, runs),
        source,
        table,
        key,
        fields,
        _get_text_profile(profile),
    )


def sync_webinars(
    spark: SparkSession,
    pages: str,
    start: str,
    end: str,
    database: str,
    folder: str,
    profile: str = "",
    runs: Sequence[str] = (),
) -> None:
    """Upsert the webinars in a time range, with their sessions, registrants and attendees, into four tables."""
    warehouse = Warehouse.open(spark, database, folder)
    sync_webinar_tables(
        _read_landed_pages(spark, pages, runs),
        start,
        end,
        warehouse,
        _get_text_profile(profile),
    )


def refresh_hosts(
    spark: SparkSession,
    pages: str,
    kind: str,
    target: str,
    fields: str,
    hosts: Sequence[str] = (),
    profile: str = "",
) -> None:
    """Replace the webinars, registrants or participants (--kind) of selected or all hosts. --fields is a DDL schema."""
    source = replace(endpoints.HOST_WEBINARS, name=f"host_{kind}", records_path=kind)
    refresh.refresh_hosts(
        spark.table(pages),
        source,
        Table(spark, target),
        fields,
        hosts or None,
        _get_text_profile(profile),
    )


def sync_surveys(spark: SparkSession, pages: str, database: str, folder: str) -> None:
    """Sync the survey, question, option and answer tables from the landed pages."""
    warehouse = Warehouse.open(spark, database, folder)
    sync_catalog(spark.table(pages), warehouse)
    sync_answers(spark.table(pages), warehouse.table("answer"))


def replay_days(
    spark: SparkSession, updates: str, target: str, first_day: str, last_day: str
) -> None:
    """Backfill daily loads for a date range from a contact change feed."""
    feed.replay_days(
        Table(spark, target),
        spark.table(updates),
        *map(date.fromisoformat, (first_day, last_day)),
    )


def copy(
    spark: SparkSession,
    table: str,
    location: str,
    prefix: str = "",
    delimiter: str = "|",
    csv: bool = False,
) -> None:
    """Append delimited files to a table. Succeeds even if no files match."""
    copy_into(
        Table(spark, table),
        location,
        prefix,
        line_format=LineFormat(delimiter, csv=csv),
    )


def run_script(
    spark: SparkSession, script: str, process_name: str, parameters: str = "{}"
) -> None:
    """Run a stored SQL script."""
    stored_sql.run_script(spark, script, process_name, parameters)


def unload(
    spark: SparkSession,
    sql: str,
    key: str,
    parameters: str = "{}",
    labels: Sequence[str] = (),
    delimiter: str = "|",
    compression: str = "none",
    overwrite: bool = False,
) -> None:
    """Write a stored query's result as delimited part files or, with --labels, as one ordered file plus a header."""
    text_format = TextFormat(delimiter, compression=compression)
    unload_query(
        spark, StoredQuery(sql, parameters), key, text_format, labels, overwrite
    )


def assemble_reports(
    spark: SparkSession,
    location: str,
    destination: str,
    extension: str = "csv",
    part_folders: bool = False,
) -> None:
    """Concatenate each report's numbered parts into one attachment. --part-folders includes unload's part folders."""
    attachments.assemble_reports(
        spark, location, destination, extension, part_folders=part_folders
    )


def export(
    spark: SparkSession,
    pages: str,
    object_name: str,
    fields: str,
    folder: str,
    format_name: str = "csv",
    times_as_epoch: bool = False,
    fetched_at: str = "",
) -> None:
    """Export the landed records of a CRM object as csv, json or ndjson. --fields is a DDL schema."""
    export_object(
        spark.table(pages),
        object_name,
        fields,
        folder,
        format_name,
        times_as_epoch,
        fetched_at or None,
    )


def export_objects(
    spark: SparkSession,
    pages: str,
    destination: str,
    format_name: str = "ndjson",
    objects: Sequence[str] = (),
) -> None:
    """Export the given CRM objects (default: all), each with every field in its latest describe response."""
    export_described(spark.table(pages), destination, format_name, objects or None)


def publish_objects(
    spark: SparkSession,
    sql: str,
    object_name: str,
    id_field: str,
    keys: Sequence[str],
    transport: str,
    outcomes: str,
    run_id: str,
    parameters: str = "{}",
    protected: Sequence[str] = (),
    lookups: Sequence[str] = (),
    bulk: bool = False,
) -> None:
    """Upsert a stored query's rows to a CRM object. Lookups are given as column=external_id_field."""
    target = CrmObject(
        object_name, id_field, protected, _parse_key_value_pairs(lookups)
    )
    publish_fn = publish_bulk if bulk else publish_records
    outcome_log = OutcomeLog(Table(spark, outcomes), run_id)
    publish_fn(
        StoredQuery(sql, parameters),
        target,
        keys,
        pkgutil.resolve_name(transport),
        outcome_log,
    )


def publish_contacts(
    spark: SparkSession,
    sql: str,
    keys: Sequence[str],
    transport: str,
    outcomes: str,
    run_id: str,
    parameters: str = "{}",
) -> None:
    """Upsert a stored query's rows to the marketing service by email."""
    outcome_log = OutcomeLog(Table(spark, outcomes), run_id)
    publish_query(
        StoredQuery(sql, parameters), keys, pkgutil.resolve_name(transport), outcome_log
    )


def score(
    spark: SparkSession,
    sql: str,
    scorer: str,
    results: str,
    destination: str,
    parameters: str = "{}",
    batch_size: int = 100,
    overwrite: bool = False,
) -> None:
    """Score a stored query's rows with a scorer (module:function) and write them to files. --results is a DDL schema."""
    scorer_fn = pkgutil.resolve_name(scorer)
    score_query(
        spark,
        StoredQuery(sql, parameters),
        scorer_fn,
        results,
        destination,
        batch_size,
        overwrite,
    )


def score_in_query(
    spark: SparkSession,
    sql: str,
    scorer: str,
    results: str,
    target: str,
    parameters: str = "{}",
    batch_size: int = 100,
) -> None:
    """Refresh a table from a stored query that calls a scorer (module:function) as the table function 'score'."""
    scored_df = query_with_scorer(
        spark,
        StoredQuery(sql, parameters),
        pkgutil.resolve_name(scorer),
        results,
        batch_size,
    )
    loads.refresh(Table(spark, target), scored_df)


def mail_reports(
    spark: SparkSession,
    sql: str,
    key: str,
    order: Sequence[str],
    labels: Sequence[str],
    recipients: str,
    subject: str,
    text: str,
    folder: str,
    transport: str,
    outcomes: str,
    run_id: str,
    parameters: str = "{}",
    extension: str = "csv",
) -> None:
    """Email a stored query's rows as one attachment per key. The recipients table has the key, name, to, cc and bcc."""
    mailing_config = MailingConfig(key, order, labels, subject, text, extension)
    outcome_log = OutcomeLog(Table(spark, outcomes), run_id)
    transport_fn = pkgutil.resolve_name(transport)
    log_outcome_counts(
        send_query_reports(
            StoredQuery(sql, parameters),
            spark.table(recipients),
            mailing_config,
            transport_fn,
            outcome_log,
            folder,
        ),
        sql,
    )


def query_service(
    spark: SparkSession,
    sql: str,
    resource: str,
    fields: str,
    transport: str,
    target: str,
    filterable: Sequence[str] = (),
    parameters: str = "{}",
) -> None:
    """Refresh a table from a stored query that reads a paginated API as the table 'service'. --fields is a DDL schema."""
    ServiceTable(
        spark,
        ListingClient(resource, pkgutil.resolve_name(transport)),
        fields,
        filterable,
    ).expose("service")
    loads.refresh(Table(spark, target), StoredQuery(sql, parameters).run(spark))


def extract_slices(
    spark: SparkSession,
    resource: str,
    fields: str,
    time_field: str,
    transport: str,
    landing: str,
    target: str,
    slice_size: int = 10_000,
) -> None:
    """Refresh a table with all records from a paginated API, read in balanced time slices. --fields is a DDL schema."""
    client = ListingClient(resource, pkgutil.resolve_name(transport))
    records_df = extract_balanced(
        client, fields, time_field, slice_size, Table(spark, landing)
    )
    loads.refresh(Table(spark, target), records_df)


def stream_history(
    spark: SparkSession,
    resource: str,
    fields: str,
    arrival: str,
    transport: str,
    target: str,
    key: str,
    checkpoint: str,
    lag_seconds: int = 0,
) -> None:
    """Upsert the records that arrived at a paginated API since the checkpointed offset. --fields is a DDL schema."""
    service_table = ServiceTable(
        spark,
        ListingClient(resource, pkgutil.resolve_name(transport)),
        fields,
        [arrival],
    )
    sync_history(
        service_table,
        arrival,
        Table(spark, target),
        [key],
        checkpoint,
        lag=timedelta(seconds=lag_seconds),
    )


def load_batches(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    batch_column: str,
) -> None:
    """Upsert the source batches that are not yet in the target's ledger, and record each batch's result."""
    upsert_with_ledger(Table(spark, target), spark.table(source), keys, batch_column)


def snapshot(
    spark: SparkSession,
    table: str,
    history: str,
    name: str,
    created_at: str,
    tags: Sequence[str] = (),
) -> None:
    """Save a named snapshot of a table to a history table. Tags are given as name=value."""
    SnapshotHistory(Table(spark, history)).take(
        Table(spark, table).read(),
        table,
        name,
        created_at,
        _parse_key_value_pairs(tags),
    )


def expire_snapshots(
    spark: SparkSession,
    history: str,
    source: str,
    snapshot_type: str,
    start: str,
    end: str,
) -> None:
    """Drop the snapshots of one source and type that were created in a time range."""
    SnapshotHistory(Table(spark, history)).expire(source, snapshot_type, start, end)


def _get_target_table(
    spark: SparkSession, name: str, key: str, gather: bool
) -> loads.Target:
    return BufferedTable(Table(spark, name), [key]) if gather else Table(spark, name)


def _read_landed_pages(
    spark: SparkSession, pages: str, runs: Sequence[str]
) -> DataFrame:
    return (
        spark.table(pages).where(F.col("run_id").isin(*map(int, runs)))
        if runs
        else spark.table(pages)
    )


def _get_text_profile(name: str) -> TextProfile:
    if name and name not in LOSSY_PROFILES:
        raise ValueError(f"Unknown profile {name!r}; use one of {list(LOSSY_PROFILES)}")
    return LOSSY_PROFILES.get(name, PASSTHROUGH)


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)
