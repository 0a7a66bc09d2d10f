"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WS = re.compile(r"\s+")


def region_key_text(s: str | None) -> str | None:
    """NFKC (turns no-break spaces into spaces), trim, collapse whitespace, full case folding."""
    if s is None:
        return None
    return _WS.sub(" ", unicodedata.normalize("NFKC", s)).strip().casefold()


def region_key_udf():
    """Vectorised region key; apply it to distinct region texts, not to every event.

    Built inside a function so that it is shipped to Python workers by value
    and does not require this package to be installed on executors.
    """
    import re as _re
    import unicodedata as _ud

    ws = _re.compile(r"\s+")

    def key(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: None if s is None
                         else ws.sub(" ", _ud.normalize("NFKC", s)).strip().casefold())

    return F.pandas_udf(key, StringType())
