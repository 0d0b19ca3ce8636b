"""Writers for tables, files, databases and remote services. All can be rerun after an interruption."""
