"""Service defaults shared by the jobs and reports."""

from __future__ import annotations

# The service day of the landed data set; history is served up to two days before it.
AS_OF = "2025-06-18"
HISTORY_START = "2020-01-01"
HISTORY_END = "2025-06-16"
FORECAST_HORIZON = 260
