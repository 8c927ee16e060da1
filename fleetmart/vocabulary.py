"""Source data labels and thresholds shared across jobs."""

# Metric names. The first three are percentages.
CPU = "cpu_pct"
MEMORY = "mem_pct"
DISK = "disk_pct"
NETWORK = "net_in_kbps"
PERCENT_METRICS = (CPU, MEMORY, DISK)
MAIN_METRICS = (*PERCENT_METRICS, NETWORK)

# A host at or above this CPU percentage is considered overloaded, and therefore unavailable.
OVERLOAD_PCT = 80

# Ticket severities, most severe first, and the status of a resolved ticket.
SEVERITIES = ("P0", "P1", "P2", "P3")
HIGH_SEVERITIES = ("P0", "P1")
RESOLVED = "已解决"
