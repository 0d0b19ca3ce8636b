"""Query, assemble and email multiple reports in a single job.

Executors write attachments to files, so a report can be any size and is never held in a single column value.
The transport receives one request per report, referencing the attachment file; ``build_email`` turns it into a message.
"""

import json
import mimetypes
from collections.abc import Sequence
from dataclasses import dataclass
from email.message import EmailMessage

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.text import empty_to_null, split_addresses
from ferrybook.operators.joins import attach, keep_keys
from ferrybook.paths import resolve_arrow_path, qualify_path
from ferrybook.service import Request, Transport
from ferrybook.session import materialize
from ferrybook.sinks.delivery import UNSENT, send_each
from ferrybook.sinks.named_files import write_named_files
from ferrybook.sinks.outcomes import SKIPPED, OutcomeLog, idempotency_key
from ferrybook.sinks.unload import TextFormat
from ferrybook.sources.stored_sql import RowSource, resolve_row_source

MESSAGES_PATH = "messages"

_RECIPIENT_TYPES = ("to", "cc", "bcc")


@dataclass(frozen=True)
class MailingConfig:
    """Settings shared by all reports in a job.

    Query rows are grouped into reports by ``key`` and sorted by the ``order`` columns, ascending. The non-key columns
    form the report lines, and ``labels`` supplies the header row.
    """

    key: str
    order: Sequence[str]
    labels: Sequence[str]
    subject: str
    text: str
    extension: str = "csv"
    text_format: TextFormat = TextFormat(null_marker="")


def send_query_reports(
    source: RowSource,
    recipients: DataFrame,
    config: MailingConfig,
    send: Transport,
    outcome_log: OutcomeLog,
    output_dir: str,
) -> DataFrame:
    """Send one email per report, with the report as its only attachment, and return the stored outcomes.

    ``recipients`` has one row per key, with the attachment's ``name`` and the address lists ``to``, ``cc`` and ``bcc``.
    Each of those keys with query rows gets a report, which is written to ``output_dir`` on shared storage.
    Reports with no addresses are skipped, and a rejected message does not block the others.

    A run's reports are persisted as a partition of ``<outcome table>_reports`` before any are sent. A restart with the
    same ``run_id`` reuses them even if the query results have changed, and does not resend those already accepted.
    """
    reports_table = outcome_log.table.sibling("reports")
    run_partition = f"run-{outcome_log.run_id}"
    if {"run": run_partition} not in reports_table.partitions():
        df = resolve_row_source(source, outcome_log.table.spark)
        reports_table.put_partition(
            _assemble_reports(df, recipients, config, outcome_log.run_id, output_dir),
            {"run": run_partition},
        )
    reports = reports_table.read().where(F.col("run") == run_partition).drop("run")

    requests = reports.where("recipients > 0").select(
        config.key,
        F.lit("POST").alias("method"),
        F.lit(MESSAGES_PATH).alias("path"),
        _build_message_json(config).alias("body"),
        "idempotency_key",
    )
    outcomes = send_each(requests, [config.key], send, outcome_log).select(
        config.key, "route", "status", "error"
    )
    return attach(reports, outcomes, [config.key]).fillna(
        {"route": UNSENT, "status": SKIPPED}
    )


def build_email(request: Request, sender: str) -> tuple[EmailMessage, list[str]]:
    """Return the request's email, with its attachment, and all envelope recipients. Bcc is omitted from the headers."""
    payload = json.loads(request.body)
    message = EmailMessage()
    headers = {
        "From": sender,
        "To": payload.get("to"),
        "Cc": payload.get("cc"),
        "Subject": payload["subject"],
    }
    for name, value in headers.items():
        if value:
            message[name] = value
    message.set_content(payload["text"])
    name, (filesystem, path) = payload["attachment"]["filename"], resolve_arrow_path(
        payload["attachment"]["uri"]
    )
    media_type, subtype = (
        mimetypes.guess_type(name)[0] or "application/octet-stream"
    ).split("/")
    with filesystem.open_input_stream(path, compression=None) as stream:
        message.add_attachment(stream.read(), media_type, subtype, filename=name)
    return message, payload["recipients"]


def _assemble_reports(
    df: DataFrame,
    recipients: DataFrame,
    config: MailingConfig,
    run_id: str,
    output_dir: str,
) -> DataFrame:
    """Write the attachments and return report metadata. File names derive from the key, as report names may repeat."""
    spark = df.sparkSession
    key = config.key
    schema = df.drop(config.key).schema
    if len(config.labels) != len(schema):
        raise ValueError(
            f"The labels {list(config.labels)} don't match the columns {schema.names}"
        )
    labels = (
        spark.range(0, 1, 1, 1).select(*map(F.lit, config.labels)).toDF(*schema.names)
    )
    header = labels.select(config.text_format.line(labels.schema)).first()[0]

    file_name = idempotency_key(F.lit(run_id), F.lit(config.subject), key).alias(
        "file_name"
    )
    text = F.concat(config.text_format.line(schema), F.lit("\n")).alias("text")
    body_lines = keep_keys(df, recipients, [key]).select(
        file_name, F.struct(*config.order).alias("place"), text
    )
    body_lines = materialize(body_lines)
    # Header lines get a null sort key (``place``), so they sort first.
    header_lines = (
        body_lines.select("file_name")
        .distinct()
        .withColumn("text", F.lit(header + "\n"))
    )
    files = write_named_files(
        body_lines.unionByName(header_lines, allowMissingColumns=True), output_dir
    )

    addresses = {
        recipient_type: split_addresses(F.col(recipient_type))
        for recipient_type in _RECIPIENT_TYPES
    }
    report_metadata = recipients.withColumns(
        {**addresses, "file_name": file_name}
    ).join(files, "file_name")
    return report_metadata.select(
        key,
        F.concat("name", F.lit(f".{config.extension.removeprefix('.')}")).alias(
            "filename"
        ),
        F.concat(F.lit(f"{qualify_path(spark, output_dir)}/"), "file_name").alias(
            "attachment_uri"
        ),
        F.col("bytes").alias("attachment_bytes"),
        F.col("sha256").alias("attachment_sha256"),
        F.concat(*_RECIPIENT_TYPES).alias("addresses"),
        F.size(F.concat(*_RECIPIENT_TYPES)).cast("bigint").alias("recipients"),
        *[
            empty_to_null(F.array_join(recipient_type, ", ")).alias(
                f"shown_{recipient_type}"
            )
            for recipient_type in ("to", "cc")
        ],
        F.col("file_name").alias("idempotency_key"),
    )


def _build_message_json(config: MailingConfig) -> Column:
    attachment = "struct(filename, attachment_uri AS uri, attachment_bytes AS bytes, attachment_sha256 AS sha256)"
    fields = {
        "recipients": F.col("addresses"),
        "to": F.col("shown_to"),
        "cc": F.col("shown_cc"),
        "subject": F.lit(config.subject),
        "text": F.lit(config.text),
        "attachment": F.expr(attachment),
    }
    return F.to_json(F.struct(*[value.alias(name) for name, value in fields.items()]))
