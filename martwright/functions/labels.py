"""Rule-based labeling expressions."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    matches = [when(condition, label) for label, condition in rules.items()]
    return coalesce(*matches, lit(default).cast("string"))


def band_label(
    value: Column,
    lower_bounds: Mapping[str, float],
    default: str,
    inclusive: bool = True,
) -> Column:
    """Return the label of the highest bound <= ``value`` (< if not ``inclusive``), or ``default`` if none matches."""
    compare = operator.ge if inclusive else operator.gt
    sorted_labels = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_match(
        {label: compare(value, lower_bounds[label]) for label in sorted_labels}, default
    )
