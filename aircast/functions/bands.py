"""AQI risk bands as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aircast.schema import BAND_EDGES, BAND_LABELS


def risk_band(value: Column, edges=BAND_EDGES) -> Column:
    """Band 0..len(edges) of the unrounded value; NULL (or NaN) gives NULL."""
    expr = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        expr = F.when(value < edges[i], F.lit(i)).otherwise(expr)
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("int")).otherwise(expr).cast("int")


def band_label(band: Column, labels=BAND_LABELS) -> Column:
    """Display label of a band number; a missing band has none."""
    return F.get(F.array(*[F.lit(x) for x in labels]), band)


def with_band(df, value: str, band: str = "band", label: str | None = "label"):
    """Add band (and label) columns for the named value column."""
    out = df.withColumn(band, risk_band(F.col(value)))
    if label:
        out = out.withColumn(label, band_label(F.col(band)))
    return out
