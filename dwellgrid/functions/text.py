"""String key normalisation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions.columns import ColumnOrName


def normalise_key(key: ColumnOrName) -> Column:
    """Trim surrounding spaces from a key and uppercase its ASCII letters."""
    return F.translate(F.trim(key), ascii_lowercase, ascii_uppercase)
