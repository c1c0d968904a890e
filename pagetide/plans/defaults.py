"""Default time parameters for plans, chosen for a dataset covering 3 to 9 March 2025."""

AS_OF = "2025-03-07 15:37:00"
LAST_REPORT_RUN = "2025-03-07 15:00:00"
RANGE_START = "2025-03-07 00:00:00"
RANGE_END = "2025-03-08 00:00:00"
COMPACT_BEFORE = "2025-03-08 00:00:00"
TRAIN_BEFORE = "2025-03-08 00:00:00"
FORECAST_DAY = "2025-03-09"
EXPIRE_BEFORE = "2025-03-06 00:00:00"
