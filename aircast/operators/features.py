"""Calendar, lag and label features of the daily table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.functions.timefmt import is_weekend
from aircast.schema import DAILY_MEASURES, FEATURES, LABEL


def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Add month (1-12), day_of_year (1-366) and is_weekend (Saturday, Sunday)."""
    d = F.col(date)
    return df.withColumns({
        "month": F.month(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "is_weekend": is_weekend(d),
    })


def lag_and_target(df: DataFrame, keys: Sequence[str] = ("location_id",), time: str = "date",
                   col: str = "aqi", lags: Sequence[int] = (1, 2), horizon: int = 1) -> DataFrame:
    """Add ``col`` from earlier rows (``<col>_lag<n>``) and a later row (the label).

    Steps count rows, not days.  All shifts share one window and one sort.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    cols = {f"{col}_lag{n}": F.lag(col, n).over(w) for n in lags}
    cols[LABEL] = F.lead(col, horizon).over(w)
    return df.withColumns(cols)


def training_table(daily: DataFrame, keys: str = "location_id", require_label: bool = True, label_date: bool = False) -> DataFrame:
    """Sixteen features in model order, the label and the date, complete rows only.

    With ``require_label=False`` rows without a next day are kept, for scoring
    every day of the history.  ``label_date`` adds the date that the label is of.
    """
    feats = lag_and_target(calendar_features(daily.select(keys, "date", *DAILY_MEASURES)), (keys,))
    if label_date:
        feats = feats.withColumn("label_date", F.lead("date").over(Window.partitionBy(keys).orderBy("date")))
    need = FEATURES[1:] + ([LABEL] if require_label else [])
    return feats.withColumnRenamed(keys, "location").na.drop("any", subset=need).select(
        "location", "date", *FEATURES[1:], LABEL, *["label_date"] * label_date)
