-- The contact properties that the marketing service keeps.
SELECT contact_id, email, full_name, phone, notes, signup_date, last_seen, logins, converted
FROM contacts
