"""Name comparison rules.

Server names, settings keys, tag keys and configuration leaves are compared the
way a case-insensitive SQL collation compares them: case is ignored and
trailing spaces do not count.  The original text is always what is shown.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(col) -> Column:
    """Comparison key of a name: lower-cased, trailing spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def host_key(col) -> Column:
    """Comparison key of the host part of ``host\\INSTANCE``."""
    c = F.col(col) if isinstance(col, str) else col
    return name_key(F.substring_index(c, "\\", 1))
