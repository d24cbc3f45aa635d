"""Name normalisation for grouping variants of one creative name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


def _normalize(name: str | None) -> str | None:
    if name is None:
        return None
    folded = " ".join(unicodedata.normalize("NFKC", name).lower().split())
    return folded or None


def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(_normalize, na_action="ignore")


def normalized_name(name: Column) -> Column:
    """NFKC form, default Unicode lower case, white space trimmed and collapsed.

    NULL when the name is NULL or ends up empty.  Spark has no NFKC
    function, so this runs as an Arrow-batched pandas UDF; callers apply it
    to distinct names only.
    """
    return F.pandas_udf(_normalize_batch, T.StringType())(name)
