"""Where data comes from and goes to: source tables, lake snapshots, the event log, catalog tables."""
