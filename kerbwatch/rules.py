"""The service standards that every model is scored against."""

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Rules:
    """Service thresholds for one transit agency.

    Attributes:
        zone: Time zone of scheduled times and service dates.
        window: Lookback window for the models and retention period for the ping log.
        crawl_speed_mps: Speed (about 5 mph) at or below which a vehicle counts as crawling.
        crawl_z_score: A crawl is a bottleneck when its z-score on the segment is below this.
        on_time_minutes: Inclusive range of delays that count as on time.
        plausible_minutes: Inclusive range of delays considered valid. Anything outside
            it is treated as a timetable mismatch.
        anomaly_iqr_factor: Outlier threshold, in interquartile ranges above the upper quartile.
        refresh_minute: Minute of the hour at which the hourly rebuild is due.
    """

    zone: str = "America/Los_Angeles"
    window: timedelta = timedelta(hours=48)
    crawl_speed_mps: float = 2.2
    crawl_z_score: float = -1.5
    on_time_minutes: tuple[float, float] = (-1.0, 5.0)
    plausible_minutes: tuple[float, float] = (-30.0, 120.0)
    anomaly_iqr_factor: float = 1.5
    refresh_minute: int = 5

    @property
    def plausible_delays(self) -> tuple[timedelta, timedelta]:
        """``plausible_minutes`` as durations."""
        min_delay, max_delay = self.plausible_minutes
        return timedelta(minutes=min_delay), timedelta(minutes=max_delay)


DEFAULT_RULES = Rules()
