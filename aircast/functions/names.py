"""Location name clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space that Java's trim() would miss is folded into plain spaces.
_SPACE = r"[\s  -​　]"


def trim_name(name: Column) -> Column:
    """Remove leading and trailing white space; inner text and case are kept."""
    return F.regexp_replace(name, rf"^{_SPACE}+|{_SPACE}+$", "")


def normalise_name(name: Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case (no locale)."""
    return F.lower(F.regexp_replace(trim_name(name), rf"{_SPACE}+", " "))
