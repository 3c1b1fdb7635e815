"""Read-only reports on deliveries and on the history of load attempts."""
