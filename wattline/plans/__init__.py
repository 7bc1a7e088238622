"""Jobs that compose operators and write tables, reports and metrics to a workspace."""
