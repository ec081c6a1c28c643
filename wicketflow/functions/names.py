"""Column expressions for player names, the only key that identifies a player."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lower, pandas_udf, regexp_replace, trim


def is_named(name_col: str) -> Column:
    """Return whether the name is neither null nor empty."""
    return col(name_col).isNotNull() & (col(name_col) != "")


def name_order(name_col: str) -> list[Column]:
    """Return sort keys for ascending code point order with nulls last."""
    return [isnull(name_col), col(name_col)]


def normalised_name(name_col: str) -> Column:
    """Normalise a name to lowercase NFC, trimming and collapsing spaces."""

    # Spark has no built-in Unicode normalisation. The UDF is local so that it is pickled by value.
    @pandas_udf("string")
    def normalise_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return trim(regexp_replace(lower(normalise_nfc(name_col)), " +", " "))
