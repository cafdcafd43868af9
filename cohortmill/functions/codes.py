"""Column expressions for matching clinical codes and free-text names."""

import re
from collections.abc import Mapping
from dataclasses import astuple, dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, explode, substring_index, when

from cohortmill.functions.values import any_of, as_column

# Up to this many prefixes use individual startswith predicates, which Parquet can push down to skip row groups.
_SMALL_PREFIX_LIMIT = 12


@dataclass(frozen=True)
class CodeSet:
    """A set of clinical codes, with each field given as a space-separated string.

    ``exact`` matches the whole code, ``prefixes`` matches its start, ``categories`` matches the part before the
    first dot, and ``patterns`` holds LIKE patterns. Matching is case-sensitive and does not trim whitespace.
    """

    exact: str = ""
    prefixes: str = ""
    categories: str = ""
    patterns: str = ""

    @classmethod
    def union(cls, *code_sets: "CodeSet") -> "CodeSet":
        """Return the union of the code sets, which is cheaper to match than each set separately."""
        return cls(
            *[
                " ".join(filter(None, field_values))
                for field_values in zip(*map(astuple, code_sets))
            ]
        )

    def matches(self, code: Column | str) -> Column:
        """Return a boolean column indicating whether the code is in this set."""
        code = as_column(code)
        conditions = _build_prefix_conditions(code, self.prefixes.split())
        conditions += [code.like(pattern) for pattern in self.patterns.split()]
        if self.exact:
            conditions.append(code.isin(self.exact.split()))
        if self.categories:
            conditions.append(
                substring_index(code, ".", 1).isin(self.categories.split())
            )
        return any_of(conditions)


def _build_prefix_conditions(code: Column, prefixes: list[str]) -> list[Column]:
    if len(prefixes) <= _SMALL_PREFIX_LIMIT:
        return [code.startswith(prefix) for prefix in prefixes]
    prefixes_by_length = groupby(sorted(prefixes, key=len), key=len)
    return [
        code.substr(1, length).isin(list(group)) for length, group in prefixes_by_length
    ]


def contains_in_order(text: Column | str, *substrings: str) -> Column:
    """Check whether the text contains the substrings in the given order, ignoring case."""
    return as_column(text).rlike("(?isu)" + ".*".join(map(re.escape, substrings)))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode to one row per label whose condition is true. Rows with no matching label are dropped."""
    return explode(
        array_compact(
            array(*[when(condition, label) for label, condition in conditions.items()])
        )
    )
