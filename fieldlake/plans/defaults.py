"""Default timestamps for job parameters."""

from datetime import UTC, datetime

AS_OF = datetime(2025, 4, 10, 12, tzinfo=UTC)
RUN_TIME = datetime(2025, 4, 20, tzinfo=UTC)
LAST_BRANCH_SYNC = datetime(2025, 3, 15, tzinfo=UTC)
PREVIOUS_LOAD = datetime(2025, 3, 20, tzinfo=UTC)
TRAINING_END = datetime(2025, 3, 24, tzinfo=UTC)
FORECAST_START = datetime(2025, 4, 7, tzinfo=UTC)
