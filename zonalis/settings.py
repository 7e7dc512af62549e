"""Configuration for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

DEFAULT_BAND_EDGE = 30.0


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class Settings:
    """Run parameters. Pin ``as_of`` to make the outputs reproducible.

    Attributes:
        as_of: The reference timestamp of the data, in UTC. It is recorded in the published files,
            and values dated after it are forecasts.
        end_year: The last calendar year included in annual means. Defaults to the year before
            ``as_of``, because the current year has not passed quality control.
        band_edge: The boundary between the low- and high-latitude bands, in degrees.
    """

    as_of: datetime = field(default_factory=_utc_now)
    end_year: int | None = None
    band_edge: float = DEFAULT_BAND_EDGE

    def __post_init__(self) -> None:
        if not 0 < self.band_edge <= 90:
            raise ValueError(
                f"band_edge must lie in (0, 90] degrees, not {self.band_edge}"
            )
        if self.end_year is None:
            object.__setattr__(self, "end_year", self.as_of.year - 1)
