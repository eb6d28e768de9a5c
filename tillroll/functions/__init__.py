"""Column expressions used across operators (built-in Spark functions only)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as exact decimals so totals do not depend on partitioning or order.
MONEY = "decimal(38,6)"


def money_sum(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col.cast(MONEY)).cast("double")
