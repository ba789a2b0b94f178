"""Column expressions shared by the analyses: dates, text and labelled bins."""

from immunolytics.functions.bins import AGE_BANDS, FREQUENCY_LABELS, age_band, frequency_label
from immunolytics.functions.dates import age_years, parse_date, weekday_name
from immunolytics.functions.text import city_of, concat_range

__all__ = [
    "AGE_BANDS", "FREQUENCY_LABELS", "age_band", "age_years", "city_of", "concat_range",
    "frequency_label", "parse_date", "weekday_name",
]
