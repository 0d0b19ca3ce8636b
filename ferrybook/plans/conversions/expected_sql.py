"""The conversion queries in DuckDB SQL."""

from ferrybook.plans.expected_sql import utc

EMPTY_TO_NULL = """
SELECT account_id, nullif(COLUMNS(['account_number', 'account_name', 'customer_type']), ''), credit_balance,
    default_payment_method_id, nullif(COLUMNS('^email_'), ''), created_date
FROM billing_accounts"""

STRIP_NEWLINES = (
    r"SELECT invoice_id, regexp_replace(memo, '\r?\n', '', 'g') AS memo FROM invoices"
)

FINITE_OR_ZERO = "SELECT contact_id, if(isinf(reply_ratio), 0, reply_ratio) AS reply_ratio FROM contacts"

UTC_TEXT = f"""
SELECT payment_method_id, strftime({utc("last_transaction_at")}, '%Y-%m-%d %H:%M:%S') AS last_transaction_utc
FROM payment_methods"""

ISO_TEXT = "SELECT contact_id, strftime(COLUMNS(['last_seen', 'updated_at']), '%Y-%m-%dT%H:%M:%S.000Z') FROM contacts"

EPOCH_MILLIS = """
SELECT contact_id, epoch_us(signup_date) // 1000 AS signup_date, epoch_us(last_seen) // 1000 AS last_seen,
    epoch_us(updated_at) // 1000 AS updated_at
FROM contacts"""

EXPIRY_TIME = """
SELECT update_id, contact_id, if(year(ends) BETWEEN 1 AND 9999, ends, NULL) AS expires_at
FROM (SELECT *, try(updated_at + to_seconds(expires_in)) AS ends FROM contact_updates)"""
