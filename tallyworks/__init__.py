"""Election results on Spark: polling-station data cleaning, warehousing, reports and prediction."""

__version__ = "0.1.0"
