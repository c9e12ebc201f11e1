"""Text normalisation that Spark's built-in functions do not offer.

Unicode NFKC normalisation and full case folding (``ß`` to ``ss``) have no
built-in Spark expression, so :func:`name_key` is a vectorised pandas UDF.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code to executors with the UDF, so they need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name(text):
    """NFKC form, case-folded, white-space runs (no-break space included) as one space, trimmed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return re.sub(r"\s+", " ", folded).strip()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: normalize_name(s) if isinstance(s, str) else None)
