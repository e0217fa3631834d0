"""Text cleaning for athlete names.

Spark SQL has no Unicode normalisation, so NFC runs as an Arrow-batched
pandas UDF over the name column; trimming and white-space collapsing stay
native.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def clean_name(c: Column) -> Column:
    """NFC, runs of white space collapsed to one space, then trimmed; case kept."""
    collapsed = F.regexp_replace(nfc(c), r"\s+", " ")
    return F.trim(collapsed)
