"""Default as-of timestamps and parameters for the built-in queries."""

from datetime import datetime

# As-of timestamps just after the end of the sales history, the feed and the orders, respectively.
HISTORY_AS_OF = datetime(2025, 1, 1, 12)
FEED_AS_OF = datetime(2025, 3, 1, 12)
ORDERS_AS_OF = datetime(2001, 8, 2, 12)

# Snapshot timestamp of the supplied customer metrics table.
METRICS_MEASURED_AT = datetime(2025, 1, 1)

RESTATED_AS_OF = datetime(2024, 7, 1, 12)
MIGRATION_START = datetime(2024, 7, 1)
MIGRATION_END = datetime(2025, 1, 1)

CENTRE_SET = "standard"
CLUSTER_COUNT = 4
