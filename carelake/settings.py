"""Default job dates, fixed so that results are reproducible on any day."""

from datetime import date

# The logical run date, used to stamp processed rows and compute claim age.
RUN_DATE = date(2025, 1, 1)

# The last delivery date of the initial load; later deliveries are merged incrementally.
CUTOFF = date(2024, 6, 30)
