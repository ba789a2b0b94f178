"""Labelled bins for ages and symptom rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels, youngest first; the first band has no lower bound.
AGE_BANDS = ("0-9", "10-19", "20-39", "40-59", "60+")

# Frequency labels for a rate: zero, up to 0.05, up to 0.1, above 0.1.
FREQUENCY_LABELS = ("-", "rare", "common", "very common")


def age_band(age: Column | str) -> Column:
    """Band of an age in years; bins are closed on the left."""
    age = F.col(age) if isinstance(age, str) else age
    return (F.when(age < 10, AGE_BANDS[0]).when(age < 20, AGE_BANDS[1])
            .when(age < 40, AGE_BANDS[2]).when(age < 60, AGE_BANDS[3])
            .when(age >= 60, AGE_BANDS[4]))


def frequency_label(rate: Column | str) -> Column:
    """Label of a rate; bins are closed on the right and the top one is unbounded."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    return (F.when(rate == 0, FREQUENCY_LABELS[0]).when(rate <= 0.05, FREQUENCY_LABELS[1])
            .when(rate <= 0.1, FREQUENCY_LABELS[2]).when(rate > 0.1, FREQUENCY_LABELS[3]))
