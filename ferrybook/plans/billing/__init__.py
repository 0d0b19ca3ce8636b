"""Non-payment settlement, bill runs, receivables, and syncs from the billing system."""
