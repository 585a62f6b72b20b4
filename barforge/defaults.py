"""Default parameters for the named queries."""

from datetime import UTC, date, datetime

from barforge.operators.scopes import Scope

# The contract used as the market benchmark.
BENCHMARK = "ZENTAVO=C"
# Models are trained on data known before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2024, 7, 1)
# The as-of dates for rebuilding point-in-time indicators.
AS_OF_CUTOFFS = (date(2024, 7, 1), date(2025, 2, 1), date(2025, 3, 1))

# The date range republished for all symbols, and the timestamp for loads not triggered by a run.
REPUBLISH_SCOPE = Scope(date(2024, 8, 15), date(2024, 11, 10))
LOAD_TIMESTAMP = datetime(2025, 4, 2, tzinfo=UTC)
# The stored validation suite that data must pass to be published.
VALIDATION_SUITE = "intake"
# The timestamp at which two-phase jobs split the runs.
SECOND_REVIEW_TIMESTAMP = datetime(2025, 2, 15, tzinfo=UTC)

# The end date and length of the calendar of recent weekdays.
CALENDAR_END = date(2025, 1, 31)
CALENDAR_DAYS = 45
