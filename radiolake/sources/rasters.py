"""Validation of rasters (stored pixel arrays)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_rasters(rasters: DataFrame) -> DataFrame:
    """Keep rasters with a supported shape and dtype and a matching ``data`` byte length."""
    height, width, channels, dtype = map(
        F.col, ("height", "width", "channels", "dtype")
    )
    bytes_per_sample = F.when(dtype == "uint8", 1.0).otherwise(2.0)
    return rasters.filter(
        (height >= 1)
        & (width >= 1)
        & channels.isin(1, 3, 4)
        & dtype.isin("uint8", "uint16", "int16")
        & (F.octet_length("data") == bytes_per_sample * height * width * channels)
    )
