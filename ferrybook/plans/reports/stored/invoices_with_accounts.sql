-- Every invoice with the name of its account.
SELECT i.invoice_id, i.invoice_number, a.account_name, i.balance, i.due_date, i.memo, i.updated_at
FROM invoices AS i
LEFT JOIN billing_accounts AS a ON a.account_id = i.account_id
