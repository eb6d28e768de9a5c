"""Column names shared by the operators and the checks that guard them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

ORDER_COL = "row_order"

# Columns cleaning needs; a missing one stops a job before any work.
REQUIRED_LINE_COLUMNS = ("invoice", "customer_id", "description", "country",
                         "quantity", "price", "invoice_date")

# The six customer features, in the order segmentation uses them.
FEATURES = ("total_purchase", "invoice_count", "country_code",
            "most_active_hour", "most_active_day", "month_count")

# English weekday names, Monday first (index = weekday code 0..6).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
