"""Text normalisation for agency codes.

Spark has no Unicode normalisation function, so the canonical form is computed
in Python, vectorised over Arrow batches. The function body is built inside a
factory so that it ships to executors by value and depends on the standard
library only.
"""


import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_agency(name):
    """Compatibility decomposition, combining marks removed, outer white space stripped, lower case."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).strip().lower()


def _canonical_udf():
    import pandas as pd

    def canonical(name):
        import unicodedata as ud

        if name is None:
            return None
        decomposed = ud.normalize("NFKD", name)
        return "".join(c for c in decomposed if not ud.combining(c)).strip().lower()

    @F.pandas_udf("string")
    def canonical_names(names: pd.Series) -> pd.Series:
        return names.map(canonical)

    return canonical_names


def canonical_agency_col(c) -> Column:
    """Column form of :func:`canonical_agency` (an Arrow-batched pandas UDF)."""
    return _canonical_udf()(F.col(c) if isinstance(c, str) else c)
