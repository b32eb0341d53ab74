"""Default dates and cash asset that the predefined queries pass to the jobs as arguments."""

from tickloom.functions.clock import utc

CASH_ASSET = "ZUDOL"

# Splits the archive into old and recent records, or into training and test sets.
ARCHIVE_CUTOFF = utc(2025, 3, 1)

# The day to backfill. Its start and end are also the boundaries between incremental loads.
LOAD_DAY_START = utc(2025, 3, 9)
LOAD_DAY_END = utc(2025, 3, 10)

# The time at which a detector starts consuming an already active topic.
DETECTOR_START = utc(2025, 3, 9, 0, 0, 10)

# Target schema version for the trades topic migration.
TRADE_SCHEMA_VERSION = 3
