"""String expressions used in feed handling."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_slug(name: Column) -> Column:
    """Lower-case and drop every character that is not a letter or digit."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")


def slug(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())
