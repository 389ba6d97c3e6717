"""Default dates and training and tuning settings for the predefined queries."""

from __future__ import annotations

from datetime import date

from tidecast.functions.clock import start_of_day
from tidecast.functions.periods import DateRange, SplitCalendar, first_of_month
from tidecast.models.settings import FAMILY_OPTIONS, TuningConfig
from tidecast.operators.model_drift import BASELINE_MONTHS
from tidecast.plans.training import Training

AS_OF = date(2025, 3, 21)
CUT_OFF = start_of_day(AS_OF)
CALENDAR = SplitCalendar.as_of(AS_OF)

# Daily drift compares the last training months with the test months; intraday drift splits on a fixed date.
DRIFT_BASELINE = DateRange(
    first_of_month(CALENDAR.test.start, -BASELINE_MONTHS), CALENDAR.train.end
)
INTRADAY_SPLIT = date(2025, 3, 8)

SERIES_TRAINING = Training(AS_OF)
TRACKED_RUN_DATES = (AS_OF, date(2025, 1, 21), date(2025, 2, 21))
CHAMPION_CHALLENGER_DATES = (date(2025, 2, 21), AS_OF)
NIGHTLY_RUN_DATES = (AS_OF, date(2025, 3, 22), date(2025, 3, 23))

POOLED_TRAINING = Training(AS_OF)
RANDOM_SEARCH = TuningConfig(families=tuple(FAMILY_OPTIONS), wave_size=None)
ADAPTIVE_SEARCH = TuningConfig(wave_size=25)
TRIALS_BEFORE_STOP = 50
