"""Small-cell suppression of patient counts in published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cohortmill.functions.values import flag

# Counts at or below this threshold could identify patients.
SUPPRESSION_THRESHOLD = 10


class DisclosureError(ValueError):
    """Raised when a table intended for release contains an unsuppressed small count."""


def suppress_small_cells(
    df: DataFrame,
    count_col: str,
    by: Sequence[str],
    label_col: str,
    threshold: int = SUPPRESSION_THRESHOLD,
) -> DataFrame:
    """Set small counts to null in a table with one row per group and label, adding ``pct`` and ``suppressed``.

    Percentages reveal a group's total, and therefore the sum of its suppressed cells. If that sum is also small,
    the group's smallest remaining cell is suppressed too (complementary suppression).
    """
    n = col(count_col)
    group_window = Window.partitionBy(*by)
    cell = struct(n, label_col)
    suppressed_sum = F.sum(when(n <= threshold, n)).over(group_window)
    smallest_remaining = F.min(when(n > threshold, cell)).over(group_window)
    is_suppressed = (n <= threshold) | (
        (suppressed_sum <= threshold) & (cell == smallest_remaining)
    )
    flagged_df = df.withColumns(
        {
            "pct": 100.0 * n / F.sum(n).over(group_window),
            "suppressed": flag(is_suppressed),
        }
    )
    return flagged_df.withColumns(
        {name: when(col("suppressed") == 0, col(name)) for name in (count_col, "pct")}
    )


def require_releasable(
    df: DataFrame, count_col: str, threshold: int = SUPPRESSION_THRESHOLD
) -> None:
    """Raise ``DisclosureError`` if any count is at or below the threshold."""
    if not df.filter(col(count_col) <= threshold).isEmpty():
        raise DisclosureError(f"{count_col} shows a count of {threshold} or fewer")
