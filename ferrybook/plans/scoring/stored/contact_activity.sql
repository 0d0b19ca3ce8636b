-- What the engagement scorer takes, in the order that it expects.
SELECT contact_id, logins, messages_sent, reply_ratio
FROM contacts
