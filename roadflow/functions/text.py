"""Text helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_name(value: str | None) -> str | None:
    """Key under which spellings of one name meet: NFC, outer white space removed, lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).strip().lower())


@F.pandas_udf(StringType())
def fold_name_udf(values: pd.Series) -> pd.Series:
    """Arrow-batched ``fold_name``; Spark has no Unicode normalization built in."""
    return values.map(fold_name, na_action="ignore")
