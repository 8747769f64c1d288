"""String expressions for location names and lake keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(name: Column) -> Column:
    """Storage slug of a display name: lower case, spaces as underscores.

    Other characters, including non-ASCII letters, are kept, so 'Port Selvam'
    becomes 'port_selvam' and 'Varāgudi' becomes 'varāgudi'.
    """
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))
