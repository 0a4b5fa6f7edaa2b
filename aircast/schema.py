"""Names, feeds, aggregates and presets shared by every job.

The air-quality preset lives here so operators can stay generic over key,
time and measure columns.
"""

from __future__ import annotations

from dataclasses import dataclass

# Feed variable names as delivered, mapped to the canonical measure names.
WEATHER_VARIABLES = {
    "temperature_2m": "temp",
    "relative_humidity_2m": "humidity",
    "rain": "rain",
    "wind_speed_10m": "wind_speed",
    "wind_direction_10m": "wind_dir",
}
AIR_VARIABLES = {
    "pm10": "pm10",
    "pm2_5": "pm2_5",
    "nitrogen_dioxide": "no2",
    "ozone": "o3",
    "european_aqi": "aqi",
}

WEATHER_MEASURES = list(WEATHER_VARIABLES.values())
AIR_MEASURES = list(AIR_VARIABLES.values())
# Hourly column order: weather first, then air.
HOURLY_MEASURES = WEATHER_MEASURES + AIR_MEASURES
# Daily column order, as the daily table is written.
DAILY_MEASURES = ["temp", "humidity", "wind_speed", "wind_dir", "rain",
                  "pm10", "pm2_5", "no2", "o3", "aqi"]

# Daily aggregate of each measure: means for weather state, a sum for rain,
# and maxima for pollutants, since the worst hour sets the day's risk.
DAILY_AGGREGATES = {
    "temp": "mean", "humidity": "mean", "wind_speed": "mean", "wind_dir": "mean",
    "rain": "sum",
    "pm10": "max", "pm2_5": "max", "no2": "max", "o3": "max", "aqi": "max",
}

# Model inputs in fixed order; the location is a category.
FEATURES = ["location", "month", "day_of_year", "is_weekend",
            "temp", "humidity", "wind_speed", "wind_dir", "rain",
            "aqi", "aqi_lag1", "aqi_lag2",
            "pm10", "pm2_5", "no2", "o3"]
NUMERIC_FEATURES = FEATURES[1:]
LABEL = "target_aqi"

# Risk bands of the AQI: upper edges (exclusive) and their display labels.
BAND_EDGES = [20.0, 40.0, 60.0, 80.0]
BAND_LABELS = ["Mükemmel", "İyi", "Orta", "Kötü", "Tehlikeli"]

# Display fallbacks for pollutants with no usable reading in a live window.
DISPLAY_FALLBACKS = {"pm2_5": 25.0, "pm10": 40.0, "no2": 15.0, "o3": 60.0}

# Current-condition cards: (measure, title, unit) in display order.
CONDITION_CARDS = [
    ("pm2_5", "PM2.5", "µg/m³"),
    ("pm10", "PM10", "µg/m³"),
    ("no2", "NO2", "µg/m³"),
    ("o3", "OZON", "µg/m³"),
    ("temp", "Sıcaklık", "°C"),
    ("humidity", "Nem", "%"),
    ("wind_speed", "Rüzgar Hızı", "km/s"),
    ("rain", "Yağış", "mm"),
]

# Settled history starts here and ends this many days before the run date.
HISTORY_START = "2023-01-01"
SETTLE_DAYS = 5
DEFAULT_AS_OF = "2025-01-10"


@dataclass(frozen=True)
class Feed:
    """One landed response table and the variables its `hourly` object carries."""

    name: str
    variables: dict[str, str]
    stamp: str  # landing or request time column carried to the hourly rows
    has_status: bool  # history feeds carry an HTTP status; live requests do not

    @property
    def measures(self) -> list[str]:
        return list(self.variables.values())


AIR = Feed("air", AIR_VARIABLES, "fetched_at", True)
WEATHER = Feed("weather", WEATHER_VARIABLES, "fetched_at", True)
FORECAST = Feed("forecast", {**WEATHER_VARIABLES, **AIR_VARIABLES}, "requested_at", False)
