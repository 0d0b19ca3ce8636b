-- Each owed invoice's share of its batch, as the scorer works it out, with the type of its account.
WITH posted AS (
    SELECT * FROM invoices WHERE status = 'Posted' AND balance IS NOT NULL
)
SELECT scored.invoice_id, scored.account_id, accounts.customer_type, scored.first_invoice_id, scored.slot, scored.share
FROM score(IN_BATCHES(
    SELECT invoice_id, account_id, balance FROM posted ORDER BY account_id, invoice_date, invoice_id
)) AS scored
LEFT JOIN billing_accounts AS accounts ON accounts.account_id = scored.account_id
