-- Every invoice, linked to its account by account number.
SELECT i.invoice_id, i.invoice_number, i.balance, i.due_date, i.memo, a.account_number AS account__r
FROM invoices AS i
LEFT JOIN billing_accounts AS a ON a.account_id = i.account_id
