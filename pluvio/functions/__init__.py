"""Column expressions shared by the operators."""

from pluvio.functions.numeric import exact_mean, round_half_away
from pluvio.functions.text import slug
from pluvio.functions.timeutil import (
    epoch_to_ts, iso_utc_micros, minutes_between, utc_date, utc_hour,
)

__all__ = [
    "exact_mean", "round_half_away", "slug", "epoch_to_ts", "iso_utc_micros",
    "minutes_between", "utc_date", "utc_hour",
]
