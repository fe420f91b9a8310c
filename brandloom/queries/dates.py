"""Default dates for queries.

The daily tables cover the historical period. The clickstream log contains events received since.
"""

HISTORY_START = "2023-09-01"
HISTORY_END = "2024-02-29"
LOG_START = "2024-03-01"
TARGET_DATE = "2024-03-14"
