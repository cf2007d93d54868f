"""Encoded variable names: ``feature`` or ``feature.level``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_of(variable: Column) -> Column:
    """Text before the first '.', or the whole name (``tier.2.5`` gives ``tier``)."""
    return F.substring_index(variable, ".", 1)


def level_of(variable: Column) -> Column:
    """Text after the first '.', NULL when there is none (``tier.2.5`` gives ``2.5``)."""
    pos = F.instr(variable, ".")
    return F.when(pos > 0, variable.substr(pos + 1, F.length(variable)))


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces resolve literally."""
    return "`" + name.replace("`", "``") + "`"
