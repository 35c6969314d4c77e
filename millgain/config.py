"""Plant and job settings.

Every constant of the gain computation is a field here so that a plant with
other shift lengths, windows or thresholds can reuse the jobs unchanged. The
defaults describe the 13-mill grinding plant the jobs were written for.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ThresholdRange:
    """Readings of equipment numbers in ``[low, high]`` must exceed ``threshold``.

    ``low = None`` leaves the range open downwards (zero and negative numbers
    included). Equipment outside every range has no threshold, so its readings
    are always gated out.
    """

    low: int | None
    high: int
    threshold: float


# Running thresholds of the plant, in t/h: the large mill (equipment 13) runs
# above 700, mills 9 to 12 above 160, and every lower number above 155.
DEFAULT_THRESHOLDS: tuple[ThresholdRange, ...] = (
    ThresholdRange(13, 13, 700.0),
    ThresholdRange(9, 12, 160.0),
    ThresholdRange(None, 8, 155.0),
)

# Unit labels in the column order of the stored report: the large mill first,
# then mills 12 down to 1. Each label gets one cell per regime.
REPORT_LABELS: tuple[str, ...] = (
    "MUN", "M12", "M11", "M10", "M9", "M8", "M7", "M6", "M5", "M4", "M3", "M2", "M1",
)
REGIMES: tuple[int, ...] = (1, 2)


@dataclass(frozen=True)
class PlantSettings:
    """Parameters of the shift gain computation.

    ``block_minutes`` is the response block width B. Every non-empty block
    weighs B / 60 hours, so with B = 60 a one-hour response usually touches
    two clock blocks and a steady 10 t/h improvement reports about 20 t.
    """

    shift_minutes: int = 240
    lookback_minutes: int = 60
    baseline_bucket_minutes: int = 15
    lookahead_minutes: int = 60
    block_minutes: int = 60
    regime_ratio: float = 0.9
    refresh_hours: int = 48
    thresholds: tuple[ThresholdRange, ...] = DEFAULT_THRESHOLDS
    report_labels: tuple[str, ...] = REPORT_LABELS
    # Width of the bins used to turn time-range joins into equi-joins.
    range_bin_minutes: int = 60

    def __post_init__(self) -> None:
        for name in (
            "shift_minutes",
            "lookback_minutes",
            "baseline_bucket_minutes",
            "lookahead_minutes",
            "block_minutes",
            "range_bin_minutes",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        if 1440 % self.shift_minutes:
            raise ValueError("shift_minutes must divide a day so that shifts start at midnight")
        if 60 % self.baseline_bucket_minutes and self.baseline_bucket_minutes % 60:
            raise ValueError("baseline buckets must align with clock hours")

    @property
    def report_cells(self) -> list[str]:
        """Measure columns of the stored report, in order."""
        return [f"caso{r}{label}" for label in self.report_labels for r in REGIMES]


DEFAULT_SETTINGS = PlantSettings()
