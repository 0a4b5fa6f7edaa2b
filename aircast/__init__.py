"""aircast: Spark jobs for hourly air-quality and weather feeds.

The package turns landed JSON responses from air-quality and weather feeds
into an hourly observation table and a daily history, builds calendar and lag
features, trains and evaluates a gradient-boosted next-day AQI forecaster with
MLlib, and serves forecasts, risk bands and current conditions for live
requests.  Every operator is a ``DataFrame -> DataFrame`` function that runs
over all locations at once.
"""

__all__ = ["schema"]
