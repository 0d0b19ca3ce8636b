"""Test the account and contact reports against hand-computed expected results."""

import random
from datetime import date
from decimal import Decimal

import pytest

from ferrybook.operators import components
from ferrybook.plans.billing.notices import check_notices, notifications_between
from ferrybook.plans.billing.receivables import age_receivables
from ferrybook.plans.contacts.feed import (
    grant_access,
    get_latest_versions_with_counts,
    build_validity_periods,
)
from ferrybook.plans.contacts.identity import build_identity_clusters
from ferrybook.plans.reports.attachments import recipients
from tests.support import at, row_multiset, collect_rows

EMAILS_SCHEMA = "notification_id int, account_id int, event_name string, sent_at timestamp_ntz, failed boolean"
VERSIONS_SCHEMA = (
    "update_id int, contact_id int, updated_at timestamp_ntz, phone string"
)
ONE, TWO, THREE, FOUR = (at(f"2024-01-0{day}") for day in (1, 2, 3, 4))


def test_notice_status_uses_latest_warning_with_id_as_tiebreaker(frame):
    declined = "Payment Declined"
    overdue = "Invoice Past Due"
    emails_df = frame(
        EMAILS_SCHEMA,
        *[
            (1, 1, "Invoice Posted", ONE, False),
            (2, 1, declined, None, False),
            (3, 1, declined, ONE, None),
        ],
        *[
            (4, 2, declined, ONE, True),
            (4, 2, declined, ONE, True),
            (5, 2, overdue, TWO, True),
        ],
        *[(6, 3, declined, ONE, False), (7, 3, declined, ONE, True)],
        *[
            (8, 4, declined, TWO, True),
            (9, 4, overdue, TWO, False),
            (10, 4, declined, ONE, True),
        ],
        (11, 5, declined, ONE, False),
    )
    assert collect_rows(
        check_notices(frame("account_id int", (1,), (2,), (3,), (4,)), emails_df)
    ) == row_multiset(
        (1, 0, None, 0, "never_sent"),
        (2, 2, None, 2, "never_reached"),
        (3, 2, ONE, 1, "lost_contact"),
        (4, 3, TWO, 0, "reached"),
    )


def test_notifications_between_uses_half_open_range_and_deduplicates(frame):
    rows = [
        (1, ONE, True),
        (1, ONE, True),
        (2, TWO, False),
        (3, TWO, None),
        (4, THREE, True),
        (5, None, True),
    ]
    emails_df = frame(
        "notification_id int, sent_at timestamp_ntz, failed boolean", *rows
    )
    assert collect_rows(notifications_between(emails_df, ONE, THREE)) == row_multiset(
        *rows[1:4]
    )
    assert collect_rows(
        notifications_between(emails_df, ONE, THREE, failures_only=True)
    ) == row_multiset(rows[0])


def test_receivables_age_from_due_date_with_invoice_date_fallback(frame):
    def make_invoice(account_id, balance, due_date, status="Posted"):
        return (
            account_id,
            status,
            Decimal(balance),
            date(2024, 10, 1),
            due_date and date.fromisoformat(due_date),
        )

    invoices_df = frame(
        "account_id int, status string, balance decimal(18,2), invoice_date date, due_date date",
        *[
            make_invoice(1, 1, "2024-12-31"),
            make_invoice(1, 2, "2024-12-30"),
            make_invoice(1, 4, "2024-12-01"),
        ],
        *[
            make_invoice(2, 8, "2024-11-30"),
            make_invoice(2, 16, "2024-10-02"),
            make_invoice(3, 32, None),
            make_invoice(9, 64, None),
        ],
        *[
            make_invoice(1, 0, None),
            make_invoice(1, -5, None),
            make_invoice(1, 7, None, "Draft"),
        ],
    )
    account_rows = [(1, "SMB", 1), (2, "SMB", 2), (3, None, 7)]
    accounts_df = frame(
        "account_id int, customer_type string, default_payment_method_id int",
        *account_rows,
    )
    payment_methods_df = frame(
        "payment_methods",
        *[{"payment_method_id": n, "consecutive_failures": 5 - n} for n in (1, 2)],
    )
    assert collect_rows(
        age_receivables(
            invoices_df, accounts_df, payment_methods_df, date(2024, 12, 31)
        )
    ) == row_multiset(
        ("SMB", True, "current", 1, 1, 1),
        ("SMB", True, "1-30", 2, 1, 6),
        ("SMB", False, "31-60", 1, 1, 8),
        ("SMB", False, "61-90", 1, 1, 16),
        (None, False, "over 90", 2, 2, 96),
    )


@pytest.mark.usefixtures("any_key_size")
def test_validity_period_ends_when_tracked_column_changes(frame):
    updates_df = frame(
        VERSIONS_SCHEMA,
        *[
            (9, 1, ONE, None),
            (1, 1, TWO, "overruled"),
            (2, 1, TWO, None),
            (3, 1, THREE, "a"),
            (4, 1, FOUR, None),
        ],
        *[(3, 1, THREE, "a"), (5, 1, None, "undated"), (6, None, ONE, "nobody")],
    )
    assert collect_rows(build_validity_periods(updates_df, ["phone"])) == row_multiset(
        (1, 1, ONE, THREE, None), (1, 2, THREE, FOUR, "a"), (1, 3, FOUR, None, None)
    )


def test_latest_version_returns_entire_row_and_count_excludes_duplicates(frame):
    rows = [
        (1, 1, TWO, "a"),
        (2, 1, TWO, None),
        (2, 1, TWO, None),
        (3, 1, ONE, "b"),
        (4, 1, None, "c"),
    ]
    updates_df = frame(VERSIONS_SCHEMA, *rows, (5, 2, None, "d"), (6, None, ONE, "e"))
    assert collect_rows(get_latest_versions_with_counts(updates_df)) == row_multiset(
        (2, 1, TWO, None, 4), (5, 2, None, "d", 1)
    )


def test_access_expiry_is_relative_to_midnight_of_run_date(frame, warehouse):
    now = "2024-01-03 06:30"
    schema = "contact_id int, phone string, updated_at timestamp_ntz, expires_at timestamp_ntz"
    target = warehouse.table("t").lay_out(
        frame(schema, *[(n, "old", ONE, None) for n in (1, 2, 3)]), "contact_id"
    )
    changes = [
        (1, 1, TWO, "a", 5),
        (2, 1, TWO, None, -86_400),
        (3, 2, None, "b", 2**62),
        (4, 9, ONE, "c", 1),
    ]
    assert collect_rows(
        grant_access(
            target,
            frame(f"{VERSIONS_SCHEMA}, expires_in bigint", *changes),
            ["phone"],
            now,
        )
    ) == row_multiset(
        (1, None, at(now), TWO), (2, "b", at(now), None), (3, "old", ONE, None)
    )


def test_contacts_cluster_transitively_by_email_and_external_id_across_partitions(
    frame, monkeypatch
):
    original_flatten = components._flattened
    partition_counts = []

    def flatten_and_count_partitions(edges_df):
        flattened_df = original_flatten(edges_df)
        partition_counts.append(
            flattened_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return flattened_df

    monkeypatch.setattr(components, "_flattened", flatten_and_count_partitions)
    ids = random.Random(1).sample(range(10, 70), 60)
    emails = [
        email for n in range(30) for email in (f"p{n}@x.example", f" P{n}@X.example")
    ]
    chained_rows = [
        (contact_id, emails[n], f"E{(n + 1) // 2}", None)
        for n, contact_id in enumerate(ids)
    ]
    other_rows = [
        (1, "", "x", TWO),
        (2, " ", "x", ONE),
        (3, None, "X", None),
        (4, "x", "", None),
        (5, "", "", None),
    ]
    schema = "contact_id bigint, email string, external_id__c string, updated_at timestamp_ntz"
    contacts_df = frame(schema, *chained_rows, *other_rows)
    singletons = [(contact_id, contact_id, 1, True) for contact_id in (3, 4, 5)]
    assert collect_rows(build_identity_clusters(contacts_df)) == row_multiset(
        *[(contact_id, 10, 60, contact_id == 69) for contact_id in ids],
        (1, 1, 2, True),
        (2, 1, 2, False),
        *singletons,
    )
    assert partition_counts and min(partition_counts) > 1


def test_recipients_preserve_order_and_duplicates_and_hide_bcc(frame):
    rows = [(1, " A@x ;;b@x,", None, "A@x"), (2, " ", "c@x", ""), (3, None, None, None)]
    reports_df = frame("id int, a string, b string, c string", *rows)
    assert collect_rows(recipients(reports_df, "id", "a", "b", "c")) == row_multiset(
        (1, 1, "to", "A@x", True),
        (1, 2, "to", "b@x", True),
        (1, 3, "bcc", "A@x", False),
        (2, 1, "cc", "c@x", True),
    )
