"""DataFrame operators for panel research, grouped by stage."""
