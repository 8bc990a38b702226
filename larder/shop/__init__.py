"""An online shop's tables, feature definitions, formulas, rules and lookup endpoints."""

from datetime import date

from larder.functions.times import HOUR, utc

# The default as-of time for jobs, and the time at which monitoring checks run.
AS_OF = utc(2025, 7, 1)
CHECKED_AT = AS_OF + 6 * HOUR

# Date of the baseline snapshot for drift detection.
DRIFT_BASELINE = date(2025, 6, 2)

SEED = 42
