-- What the accounts on one plan have been billed since a date.
-- Both sides are reduced to one row per account first, so subscriptions don't multiply invoices.
WITH subscribed AS (
    SELECT account_id, count(*) AS subscriptions
    FROM subscriptions
    WHERE plan_name = :plan AND status = :status
    GROUP BY account_id
),
billed AS (
    SELECT account_id, count(*) AS invoices, sum(amount) AS billed
    FROM invoices
    WHERE invoice_date >= CAST(:since AS DATE)
    GROUP BY account_id
)
SELECT account_id, subscriptions, coalesce(invoices, 0) AS invoices, coalesce(billed, 0) AS billed
FROM subscribed
LEFT JOIN billed USING (account_id)
