"""Payment status normalisation.

Feeds deliver statuses with stray case and surrounding white space
("COMPLETED", " Pending").  A status is matched after trimming white space
and folding case; the four known names are then written canonically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four statuses a payment can have, in their canonical spelling.
CANONICAL_STATUSES = ("Completed", "Refunded", "Failed", "Pending")

# Every character that counts as white space, no-break and other typographic spaces included.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.trim(col, F.lit(WHITE_SPACE))


def status_key(status: Column | str = "status") -> Column:
    """Lower-cased, trimmed status used for comparisons."""
    col = F.col(status) if isinstance(status, str) else status
    return F.lower(trim_space(col))


def canonical_status(status: Column | str = "status") -> Column:
    """The canonical name when the status is one of the four, else as stored."""
    col = F.col(status) if isinstance(status, str) else status
    key = status_key(col)
    out = col
    for name in reversed(CANONICAL_STATUSES):
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def is_status(name: str, status: Column | str = "status") -> Column:
    """True when the status matches ``name`` after trimming and case folding."""
    return status_key(status) == F.lit(name.lower())


def is_completed(status: Column | str = "status") -> Column:
    return is_status("completed", status)
