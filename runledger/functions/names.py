"""Workflow names as redeploys spell them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(name: Column) -> Column:
    """A name without white space, of any kind, at both ends."""
    return F.regexp_replace(name, _EDGE_SPACE, "")


def normal_name(name: Column) -> Column:
    """The form in which copies of a workflow agree: trimmed and in lower case."""
    return F.lower(trimmed(name))
