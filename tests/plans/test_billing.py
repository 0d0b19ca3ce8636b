import json
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from ferrybook import OutcomeLog, Response, Table
from ferrybook.functions.text import QUOTE
from ferrybook.plans import dry_run
from ferrybook.plans.billing import bill_runs, ledger
from ferrybook.plans.billing.delinquency import (
    BillingTables,
    DelinquencyRule,
    plan_actions,
    store_plan,
)
from ferrybook.plans.billing.exports import reconcile
from ferrybook.plans.billing.live_settlement import cancel_then_settle, with_bookings
from ferrybook.plans.billing.requests import send_actions
from ferrybook.plans.billing.sync import sync_billing_object
from ferrybook.plans.billing.waterfall import preview_waterfall
from ferrybook.sources.endpoints import INVOICE_QUERY
from tests.support import (
    RecordingTransport,
    SimulatedCrash,
    at,
    row_multiset,
    landed,
    collect_rows,
    stopped_at,
    collect_values,
)


def make_invoice(invoice_id, account_id, balance, **overrides):
    decimal_balance = None if balance is None else Decimal(balance)
    base_fields = {
        "invoice_id": invoice_id,
        "account_id": account_id,
        "balance": decimal_balance,
    }
    return {
        **base_fields,
        "invoice_number": f"N{invoice_id}",
        "status": "Posted",
        **overrides,
    }


@pytest.fixture
def books(frame):
    """Billing tables where only account 1 is delinquent: account 2 has just three failures and 3 is not an SMB."""
    accounts = [(1, "SMB", Decimal(50), 11), (2, "SMB", None, 12), (3, "smb", None, 11)]
    payment_methods = [
        (11, "Active", 4, "2024-03-05T23:00:00-08:00"),
        (12, "Active", 3, "n/a"),
    ]
    subscriptions = [
        (22, 1, "Active", date(2024, 6, 1)),
        (21, 1, "Active", None),
        (23, 2, "Active", None),
    ]
    eligible_invoices = [
        make_invoice(34, 1, 30, invoice_number="A"),
        make_invoice(31, 1, -20),
        make_invoice(32, 1, 60),
        make_invoice(33, 1, 10),
    ]
    ignored_invoices = [
        make_invoice(35, 1, 0),
        make_invoice(36, 1, None),
        make_invoice(37, 1, 5, status="Draft"),
        make_invoice(38, 2, 9),
    ]
    return BillingTables(
        frame(
            "account_id bigint, customer_type string, credit_balance decimal(18,2), default_payment_method_id bigint",
            *accounts,
        ),
        frame(
            "payment_method_id bigint, status string, consecutive_failures int, last_transaction_at string",
            *payment_methods,
        ),
        frame(
            "subscription_id bigint, account_id bigint, status string, contract_effective_date date",
            *subscriptions,
        ),
        frame("invoices", *eligible_invoices, *ignored_invoices),
    )


@pytest.mark.usefixtures("any_key_size")
def test_closed_form_waterfall_matches_sequential_credit_allocation(frame):
    rng = random.Random(5)
    opening_credit = {
        1: Decimal("-250.50"),
        2: Decimal(300),
        3: None,
        4: Decimal(-9000),
    }
    invoices = [
        make_invoice(n, rng.randint(1, 5), Decimal(rng.randint(-9000, 9999)) / 100)
        for n in range(300)
    ]

    credit = {
        account_id: opening_credit.get(account_id) or 0 for account_id in range(1, 6)
    }
    expected = []
    for invoice in sorted(invoices, key=lambda invoice: invoice["invoice_number"]):
        account_id, balance = invoice["account_id"], invoice["balance"]
        credit_before = credit[account_id]
        increase = max(-balance, 0)
        decrease = (
            min(balance, credit_before) if balance > 0 and credit_before > 0 else 0
        )
        credit[account_id] += increase - decrease
        write_off = max(balance, 0) - decrease
        expected.append(
            (
                invoice["invoice_id"],
                account_id,
                balance,
                credit_before,
                increase,
                decrease,
                write_off,
                credit[account_id],
            )
        )

    accounts_df = frame(
        "account_id bigint, credit_balance decimal(18,2)", *opening_credit.items()
    )
    assert collect_rows(
        preview_waterfall(frame("invoices", *invoices), accounts_df)
    ) == row_multiset(*expected)


def test_plan_cancels_then_settles_then_closes_and_is_stored_once(books, warehouse):
    store_plan(books, warehouse.table("plan"))
    plan = store_plan(books, warehouse.table("plan")).orderBy("step").collect()
    assert [row[1:6] for row in plan] == [
        (1, "cancel", 21, None, date(2024, 3, 5)),
        (2, "cancel", 22, None, date(2024, 6, 1)),
        (3, "credit_decrease", 34, 30, None),
        (4, "credit_increase", 31, 20, None),
        (5, "credit_decrease", 32, 40, None),
        (6, "write_off", 32, 20, None),
        (7, "write_off", 33, 10, None),
        (8, "close_payment_method", 11, None, None),
    ]
    cancel_body, increase_body, write_off_body, close_body = (
        json.loads(plan[index].body) for index in (0, 3, 6, 7)
    )
    assert cancel_body == {
        "cancellationPolicy": "SpecificDate",
        "cancellationEffectiveDate": "2024-03-05",
        "invoiceCollect": True,
    }
    assert list(increase_body.values()) == [
        "31",
        20,
        "Increase",
        "Cancel - Nonpayment",
        "Customer Cash On Account",
    ]
    assert list(write_off_body.values()) == [
        "33",
        10,
        "Credit",
        "Write-off",
        "Financing Expenses:Bad Debt Expense",
    ]
    assert close_body == {"PaymentMethodStatus": "Closed"}


def test_delinquency_rule_is_configurable(books):
    assert set(
        collect_values(
            plan_actions(books, DelinquencyRule(min_failures=3)), "account_id"
        )
    ) == {1, 2}
    assert plan_actions(books, DelinquencyRule(customer_type="Partner")).isEmpty()


def test_false_success_flag_is_treated_as_failure(books, warehouse):
    plan_df = store_plan(books, warehouse.table("plan"))
    outcome_log = OutcomeLog(warehouse.table("outcomes"))
    outcomes_df = send_actions(
        plan_df, lambda request: Response(200, '{"Success": false}'), outcome_log
    )
    assert collect_values(outcomes_df.orderBy("step"), "status") == [
        "failed",
        *["skipped"] * 7,
    ]


def test_live_settlement_includes_final_invoice_and_resumes_without_duplicate_requests(
    books, frame, warehouse, tmp_path
):
    transport = RecordingTransport(dry_run.billing_system, tmp_path)
    tables_without_subscriptions = replace(
        books, subscriptions=books.subscriptions.limit(0)
    )

    def failing_reload(cancelled_df):
        raise SimulatedCrash

    def reload(cancelled_df):
        return books.accounts, books.invoices.union(
            frame("invoices", make_invoice(39, 1, 7))
        )

    with pytest.raises(SimulatedCrash):
        cancel_then_settle(books, transport, failing_reload, warehouse, "run")
    for _ in range(2):
        outcomes_df = cancel_then_settle(
            tables_without_subscriptions, transport, reload, warehouse, "run"
        )
    assert collect_rows(outcomes_df, "step", "status") == row_multiset(
        *[(step, "ok") for step in range(1, 10)]
    )
    assert collect_rows(
        outcomes_df.where("step = 8"), "action", "object_id", "amount"
    ) == row_multiset(("write_off", 39, 7))
    assert (
        len(transport.requests())
        == len({request.idempotency_key for request in transport.requests()})
        == 9
    )


def test_failed_cancellation_blocks_settlement_until_replanned(
    books, frame, warehouse, tmp_path
):
    final_invoices = [
        (40, 21, "N40", "Posted", Decimal(7), None),
        (41, 22, "N41", "Posted", Decimal(8), Decimal(1)),
    ]
    reload = partial(
        with_bookings, books, frame("cancellation_invoices", *final_invoices)
    )
    transport = RecordingTransport(
        lambda request: Response(500 if "/22/" in request.path else 200), tmp_path
    )
    outcomes_df = cancel_then_settle(books, transport, reload, warehouse, "run")
    assert collect_values(outcomes_df.orderBy("step"), "status") == [
        "ok",
        "failed",
        *["skipped"] * 7,
    ]
    assert collect_rows(
        outcomes_df.where("action = 'write_off'"), "object_id", "amount"
    ) == row_multiset((32, 20), (33, 10), (40, 7))
    assert len(transport.requests()) == 2

    outcomes_df = cancel_then_settle(
        books, dry_run.billing_system, reload, warehouse, "run"
    )
    assert collect_rows(outcomes_df, "step", "status") == row_multiset(
        *[(step, "ok") for step in range(1, 11)]
    )
    assert collect_values(
        outcomes_df.where("action = 'write_off'").orderBy("step"), "amount"
    ) == [19, 10, 7, 8]


def test_settlement_interrupted_between_table_writes_resumes_idempotently(
    books, warehouse
):
    tables = BillingTables(
        *[warehouse.table(name).replace(df) for name, df in vars(books).items()]
    )
    ledger_table = warehouse.table("ledger")
    with stopped_at(Table, "merge", lambda table, *_: table is tables.invoices):
        ledger.apply_settlement(tables, ledger_table)
    for _ in range(2):
        ledger.apply_settlement(tables, ledger_table)
        assert collect_rows(
            ledger.account_positions(tables, ledger_table)
        ) == row_multiset(
            (1, 0, 0, 0, "Closed", 30),
            (2, 1, 9, None, "Active", 0),
            (3, 0, 0, None, "Closed", 0),
        )


def test_schedules_are_evaluated_in_their_local_time_zone(frame):
    cases = {
        (None, None, "Last Day of Month"): (True, None),
        ("UTC", None, "Last Day of Month"): (False, None),
        ("Asia/Kolkata", 1, None): (True, None),
        ("ROC", None, "*"): (True, None),
        (None, 31, "*"): (False, None),
        (None, None, "29"): (False, "invalid_rule"),
        (None, None, None): (False, "invalid_rule"),
        **{
            (zone, None, "*"): (False, "unknown_zone")
            for zone in ("utc", "+01:00", "PST", "", "localtime", "it's")
        },
    }
    schema = (
        "time_zone string, run_day int, run_keyword string, triggered_at timestamp_ntz"
    )
    checked_df = bill_runs.check_schedules(
        frame(schema, *[(*rule, at("2024-03-01 03:00")) for rule in cases])
    )
    assert [(row.due, row.problem) for row in checked_df.collect()] == list(
        cases.values()
    )


def test_bill_run_is_requested_once_and_credited_after_completion(
    frame, warehouse, tmp_path
):
    invoices_df = frame(
        "invoices",
        make_invoice(1, 1, -5, bill_run_id=7, status="Draft"),
        make_invoice(2, 1, 5, bill_run_id=7),
    )
    actions_table = warehouse.table("actions")
    transport = RecordingTransport(dry_run.billing_system, tmp_path)
    for status, expected_count in [("Pending", 1), ("Completed", 2), ("Posted", 2)]:
        due_run = {
            "bill_run_id": 7,
            "triggered_at": at("2024-01-01"),
            "run_keyword": "*",
            "status": status,
        }
        runs_df = frame(
            "bill_runs",
            due_run,
            {**due_run, "bill_run_id": 8, "time_zone": "Moon/Base"},
        )
        assert (
            bill_runs.run_billing(runs_df, invoices_df, actions_table).count()
            == expected_count
        )
        assert (
            bill_runs.send_billing_actions(actions_table, transport).count()
            == len(transport.requests())
            == expected_count
        )
    [credit_body] = collect_values(actions_table.read().where("invoice_id = 1"), "body")
    assert list(json.loads(credit_body).values()) == [
        "1",
        5,
        "Increase",
        "Standard Adjustment",
        "Customer Cash On Account",
    ]
    assert collect_rows(
        actions_table.sibling("invalid_schedules").read(), "bill_run_id", "problem"
    ) == row_multiset((8, "unknown_zone"))


def test_sync_rejects_incomplete_runs_and_is_idempotent(frame, warehouse):
    runs = [
        [
            {"Id": "1", "Memo": "it's", "At": "2024-01-01T01:00:00.9+01:00"},
            {"Id": None, "Memo": "", "At": None},
        ],
        [{"Id": "1", "Memo": "later", "At": None}, {"Id": "2", "At": None}],
        [{"Id": ""}],
    ]
    pages = [
        ("invoice_query", {"records": records}, {"run_id": run_id})
        for run_id, records in enumerate(runs, 1)
    ]
    # The truncated response body is synthetic test data.
    pages = landed(
        frame,
        "api_pages",
        *pages,
        ("invoice_query", "{"),
        ("invoice_query", {}, {"http_status": 502}),
    )
    existing_df = frame(
        "id bigint, memo string, at timestamp_ntz, run_id bigint",
        {"id": 1},
        {"id": 2, "memo": "it's"},
    )
    target = warehouse.table("t").replace(existing_df)
    for _ in range(2):
        synced_df = sync_billing_object(
            pages.union(pages), INVOICE_QUERY, target, "id", ["Id", "Memo", "At"], QUOTE
        )
        assert collect_rows(synced_df) == row_multiset(
            (1, "its", at("2024-01-01"), 1),
            (None, None, None, 1),
            (2, "it's", None, None),
        )
    assert collect_rows(target.sibling("rejected_runs").read()) == row_multiset(
        (2, "missing_field Memo", 2), (3, "no_results", 1)
    )
    rejected_pages_df = target.sibling("rejects").read()
    assert collect_rows(rejected_pages_df, "reason", "raw_text") == row_multiset(
        ("unreadable_body", "{"), ("http_error", "{}")
    )


def test_reconcile_detects_mismatch_in_any_row_using_null_safe_equality(frame):
    schema = "subscription_id bigint, account_id bigint, status string, contract_effective_date date"
    stored_df = frame(schema, (1, 1, "A", None), (2, 1, "B", None), (3, 1, "A", None))
    export_rows = [
        (1, 1, "A", None),
        (2, 1, "B", None),
        (2, None, "B", None),
        (2, 1, "C", None),
        (4, 1, "A", None),
        {},
    ]
    assert collect_rows(
        reconcile(frame(schema, *export_rows), stored_df)
    ) == row_multiset(
        (2, "different", 3, "account_id,status"),
        (3, "missing_in_export", 0, None),
        (4, "missing_in_table", 1, None),
    )
