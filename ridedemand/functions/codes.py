"""All-nines missing-value codes used by weather observation files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes that mark a missing reading to be filled from its neighbours.
FILL_CODES = (9.0, 99.0, 999.0, 9999.0, 99999.0, 999999.0, 999.9)

# Codes counted when deciding whether a column is mostly missing.
COUNT_CODES = (9.0, 99.0, 999.0, 9999.0, 99999.0, 999999.0, 9.9, 99.9, 999.9, 9999.9)

# The clean matrix keeps a field whose missing readings are 999999: they are filled like any other gap.
MATRIX_COUNT_CODES = (9.0, 99.0, 999.0, 9999.0, 99999.0, 9.9, 99.9, 999.9, 9999.9)

# Rain readings equal to this code mean "no rain recorded" and become zero.
RAIN_CODE = 999.9


def is_code(col: Column | str, codes=FILL_CODES) -> Column:
    """True when ``col`` exactly equals one of ``codes`` (doubles), null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin([F.lit(float(v)) for v in codes])
