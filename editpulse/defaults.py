"""Default reporting dates and parameters for jobs."""

from datetime import date, datetime

FIRST_SNAPSHOT = "2023-12-11"
PREVIOUS_SNAPSHOT = "2024-06-09"
SNAPSHOT = "2024-10-20"

# Reporting period: start inclusive, end exclusive.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 8, 18)

# The map state is reconstructed as of the end of the reporting period.
MAP_TIMESTAMP = datetime(2024, 8, 18)

REPORT_YEAR = 2023
WORKSHOP_START = date(2023, 1, 1)

FOCUS_CONTINENT = "Africa"
FOCUS_AFTER = date(2018, 1, 1)
COMPARED_CONTINENTS = ("Africa", "Asia", "Europe")

# Number of mapping days required to count as an active contributor.
ACTIVE_DAYS = 42

# Cutoff between the initial stored rollup and the changesets merged into it incrementally.
MERGE_CUTOFF = datetime(2024, 3, 16, 12)

# Inclusive range of start dates for the newcomers to score; earlier ones are the training set.
FIRST_SCORED_DAY = date(2022, 1, 1)
LAST_SCORED_DAY = date(2023, 10, 20)

FORECAST_START = date(2024, 8, 26)
FORECAST_DAYS = 56
