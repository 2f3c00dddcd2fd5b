"""Parameters of the tag analytics jobs, in one frozen object.

Every rule constant lives here so that a job can be re-run with other
thresholds without touching operator code.  Operators never read the clock:
``today`` is always passed in.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Download-bracket lower bounds that the trends table tracks, smallest first.
MILESTONES: tuple[int, ...] = (
    500, 1000, 5000, 10000, 50000, 100000, 500000, 1000000, 5000000, 10000000,
)

# Segment labels of the segment metrics, in report order.
SEGMENTS: tuple[str, ...] = ("Total", "Editor", "PIE", "New", "Hidden", "Hot")


@dataclass(frozen=True)
class TagConfig:
    """Rule parameters.

    epoch            server day 0 (server day n is ``epoch + n`` days)
    app_threshold    distinct human tags an application needs on one day
    game_threshold   distinct human tags a game needs on one day
    window_days      days after the admission day whose traffic is summed
    maturity_lag     a cohort is measured once ``today - maturity_lag`` reaches it
    measure_floor    cohort days before this are never re-measured
    new_max_age      largest age in days (admission date minus publication) of a New app
    hidden_max_downloads  Hidden apps have fewer downloads than this
    start_day        first admission day of an empty editor_tags table
    as_of_day        the ``today`` used by report entry points that take no argument
    """

    epoch: _dt.date = _dt.date(2000, 1, 1)
    app_threshold: int = 3
    game_threshold: int = 12
    window_days: int = 7
    maturity_lag: int = 9
    measure_floor: int = 5285
    new_max_age: int = 14
    hidden_max_downloads: int = 1000
    milestones: tuple[int, ...] = MILESTONES
    segments: tuple[str, ...] = SEGMENTS
    # The tagging programme starts on 2026-06-01; reports are stated as of 2026-08-15.
    start_day: int = 9648
    as_of_day: int = 9732

    @property
    def epoch_literal(self) -> str:
        return self.epoch.isoformat()

    def date_of(self, server_day: int) -> _dt.date:
        return self.epoch + _dt.timedelta(days=server_day)

    def server_day_of(self, day: _dt.date) -> int:
        return (day - self.epoch).days

    def last_mature_day(self, today: int) -> int:
        """Latest cohort day whose seven-day window is complete and settled."""
        return today - self.maturity_lag


DEFAULT_CONFIG = TagConfig()
