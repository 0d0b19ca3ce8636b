-- Per account, the posted invoices of a period and how many of them are unpaid. A null bound is open.
SELECT account_id, :run_no AS run_no, count(*) AS invoices, count_if(balance > 0) AS unpaid
FROM invoices
WHERE status = 'Posted'
    AND (:from_day IS NULL OR invoice_date >= :from_day)
    AND (:before_day IS NULL OR invoice_date < :before_day)
GROUP BY account_id
