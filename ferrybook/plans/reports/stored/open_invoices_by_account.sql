-- The lines of each account's report of open invoices.
SELECT account_id, invoice_id, due_date, balance
FROM invoices
WHERE status = 'Posted' AND balance <> 0
