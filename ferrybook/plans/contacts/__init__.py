"""Keep the contact table up to date and track its change history."""
