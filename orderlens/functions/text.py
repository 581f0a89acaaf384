"""Normalised city names for grouping.

Spark has no Unicode normalisation function, so the accent folding runs as an
Arrow-batched pandas UDF; each batch folds only its distinct names.  The UDF
body is built from local closures, so executors need nothing but pandas to
run it.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _make_folder() -> Callable[[str], str]:
    import re
    import unicodedata

    # Canonical decomposition, combining marks removed, lower case, blanks
    # trimmed and inner runs of white space collapsed to one space.
    spaces = re.compile(r"\s+")

    def fold(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return spaces.sub(" ", bare.lower()).strip()

    return fold


def city_key(city: str | Column) -> Column:
    """Grouping key of a city name: ignores case, accents and surrounding blanks.

    'São Bento ', 'SAO BENTO' and 'sao bento' share a key; NULL stays NULL.
    """
    folder = _make_folder()

    def fold_batch(names: pd.Series) -> pd.Series:
        folded = {n: folder(n) for n in names.dropna().unique()}
        return pd.Series([folded.get(n) for n in names], dtype=object)

    col = F.col(city) if isinstance(city, str) else city
    return F.pandas_udf(fold_batch, StringType())(col)
