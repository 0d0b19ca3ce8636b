-- The account fields that the CRM mirrors.
SELECT account_id, account_number AS account_number__c, account_name, customer_type, credit_balance, created_date
FROM billing_accounts
