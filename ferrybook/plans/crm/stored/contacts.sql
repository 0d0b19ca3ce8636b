-- The contact fields that the CRM mirrors.
SELECT contact_id, external_id__c, email, full_name, phone, account__r, signup_date, last_seen, logins
FROM contacts
