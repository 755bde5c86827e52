"""Structured Streaming feeds that keep keyed tables current, restartable after a stop."""

from zonal.streaming.feeds import (
    crime_report_stream,
    crime_weekly_windows,
    scrape_price_alerts,
    scrape_upsert,
)

__all__ = ["crime_report_stream", "crime_weekly_windows", "scrape_price_alerts", "scrape_upsert"]
