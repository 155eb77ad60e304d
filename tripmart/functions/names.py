"""Expressions for parsing file names and normalizing column names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName

YEAR_MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


def extract_file_month(file_name: ColumnOrName) -> Column:
    """Return the first yyyy-MM match in a file name, or null if there is none."""
    return F.regexp_substr(file_name, F.lit(YEAR_MONTH_PATTERN))


def ascii_lower(name: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
