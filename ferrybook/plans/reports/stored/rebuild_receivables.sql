-- Rebuilds the open invoices and their monthly summary. Running it again gives the same tables.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:open_invoices) (
    invoice_id BIGINT, account_id BIGINT, invoice_month DATE, balance DECIMAL(18, 2)
) USING parquet;

CREATE TABLE IF NOT EXISTS IDENTIFIER(:summary) (
    level STRING, invoice_month DATE, customer_type STRING, invoices BIGINT, balance DECIMAL(28, 2)
) USING parquet;

INSERT OVERWRITE IDENTIFIER(:open_invoices)
SELECT invoice_id, account_id, trunc(invoice_date, 'month'), balance
FROM invoices
WHERE status = 'Posted' AND balance <> 0;

INSERT OVERWRITE IDENTIFIER(:summary)
SELECT 'type', o.invoice_month, a.customer_type, count(*), sum(o.balance)
FROM IDENTIFIER(:open_invoices) AS o
LEFT JOIN billing_accounts AS a ON a.account_id = o.account_id
GROUP BY o.invoice_month, a.customer_type;

INSERT INTO IDENTIFIER(:summary)
SELECT 'all', invoice_month, NULL, count(*), sum(balance)
FROM IDENTIFIER(:open_invoices)
GROUP BY invoice_month;
