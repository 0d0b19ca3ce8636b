-- The open invoices of each account.
SELECT account_id, count(*) AS invoices, sum(balance) AS balance
FROM invoices
WHERE status = 'Posted' AND balance <> 0
GROUP BY account_id
ORDER BY account_id
