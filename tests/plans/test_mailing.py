import hashlib
from dataclasses import replace

import pytest

from ferrybook import OutcomeLog, Response
from ferrybook.plans.reports.mailing import (
    MailingConfig,
    build_email,
    send_query_reports,
)
from tests.support import RecordingTransport, row_multiset, collect_rows

LINES_SCHEMA = "team int, n int, note string"
MAILING = MailingConfig(
    "team", ["n"], ["No.", "Note"], "Weekly notes", "Grüße", extension=".txt"
)
RECIPIENTS = [
    (1, "one/..", " a@x.example;b@x.example,", "c@x.example", "hidden@x.example"),
    (2, "same", None, "", "only-hidden@x.example"),
    (3, "same", " ; ", None, None),
    (4, "without lines", "d@x.example", None, None),
]


@pytest.fixture
def mail(frame, warehouse):
    def send_reports(lines_df, transport, run_id="week 1", mailing=MAILING):
        recipients_df = frame(
            "team int, name string, to string, cc string, bcc string", *RECIPIENTS
        )
        outcome_log = OutcomeLog(warehouse.table("outcomes"), run_id)
        return send_query_reports(
            lines_df,
            recipients_df,
            mailing,
            transport,
            outcome_log,
            warehouse.path("attachments"),
        )

    return send_reports


def test_sends_each_report_as_single_attachment_and_hides_bcc(
    spark, frame, mail, tmp_path
):
    large_report_df = spark.range(0, 20_000, 1, 5).selectExpr(
        "1 AS team", "int(19999 - id) AS n", "'x' AS note"
    )
    lines_df = frame(
        LINES_SCHEMA,
        (2, 2, "a|b\né"),
        (2, 1, None),
        (3, 1, "unsent"),
        (5, 1, "nobody's"),
        (None, 1, "lost"),
    )
    transport = RecordingTransport(lambda _: Response(200), tmp_path)
    outcomes_df = mail(lines_df.union(large_report_df), transport)
    assert collect_rows(
        outcomes_df, "team", "filename", "recipients", "shown_to", "status"
    ) == row_multiset(
        (1, "one/...txt", 4, "a@x.example, b@x.example", "ok"),
        (2, "same.txt", 1, None, "ok"),
        (3, "same.txt", 0, None, "skipped"),
    )

    messages = sorted(
        (build_email(request, "us@x.example") for request in transport.requests()),
        key=lambda pair: pair[1],
    )
    (large_email, all_recipients), (small_email, bcc_recipients) = messages
    assert (
        all_recipients
        == ["a@x.example", "b@x.example", "c@x.example", "hidden@x.example"]
        and len(bcc_recipients) == 1
    )
    assert (large_email["Cc"], small_email["To"], small_email["Subject"]) == (
        "c@x.example",
        None,
        "Weekly notes",
    )
    assert (
        "hidden" not in large_email.as_string() + small_email.as_string()
        and small_email.get_body().get_content() == "Grüße\n"
    )
    attachments = [
        next(message.iter_attachments()).get_payload(decode=True)
        for message in (large_email, small_email)
    ]
    assert attachments[0].decode() == "No.|Note\n" + "".join(
        f"{n}|x\n" for n in range(20_000)
    )
    assert attachments[1].decode() == "No.|Note\n1|\n2|a\\174b\\né\n"
    attachment_metadata = collect_rows(
        outcomes_df.where("team < 3"), "attachment_bytes", "attachment_sha256"
    )
    assert attachment_metadata == row_multiset(
        *[
            (len(content), hashlib.sha256(content).hexdigest())
            for content in attachments
        ]
    )


def test_restart_retries_only_failed_report_with_original_content_and_new_run_sends_all(
    frame, mail, tmp_path
):
    def reject_bcc_only_email(request):
        return Response(550 if "only-hidden" in request.body else 200)

    first_outcomes_df = mail(
        frame(LINES_SCHEMA, (1, 1, "old"), (2, 1, "old")), reject_bcc_only_email
    )
    assert collect_rows(first_outcomes_df, "team", "status") == row_multiset(
        (1, "ok"), (2, "failed")
    )
    updated_df = frame(LINES_SCHEMA, (1, 1, "newer"), (2, 1, "newer"))
    transport = RecordingTransport(lambda _: Response(200), tmp_path)
    assert collect_rows(
        mail(updated_df, transport), "status", "attachment_bytes"
    ) == row_multiset(("ok", 15), ("ok", 15))
    assert len(transport.requests()) == 1
    assert collect_rows(
        mail(updated_df, transport, "week 2"), "status", "attachment_bytes"
    ) == row_multiset(("ok", 17), ("ok", 17))
    assert len({request.idempotency_key for request in transport.requests()}) == 3


def test_empty_input_sends_no_reports_and_labels_must_match_columns(frame, mail):
    with pytest.raises(ValueError, match="don't match the columns"):
        mail(
            frame(LINES_SCHEMA),
            lambda _: Response(200),
            mailing=replace(MAILING, labels=["only one"]),
        )
    assert mail(frame(LINES_SCHEMA), lambda _: Response(200)).isEmpty()
