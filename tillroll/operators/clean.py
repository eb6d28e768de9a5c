"""Cleaning of raw invoice lines and the data-quality reports around it.

Cleaning keeps a line when its invoice is not a cancellation (upper-case
``C`` prefix; a null invoice stays), customer, description and country are
present, and quantity and price are positive.  Lines equal in every source
column except ``row_order`` are repeats; the earliest in the file stays.
Dates are parsed leniently (a bad date becomes null, the line stays), and
line total, a country dictionary code and calendar parts are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import as_invoice_timestamp, parse_invoice_date, weekday_name
from tillroll.functions.ranking import broadcast_if_small, code_point_codes
from tillroll.schema import ORDER_COL, REQUIRED_LINE_COLUMNS, require_columns

# Drop reasons, in the order they are checked; 'kept' is the outcome of a clean line.
REASONS = ("cancelled", "missing_customer", "missing_description", "missing_country",
           "bad_quantity", "bad_price", "duplicate")
KEPT = "kept"

DERIVED_COLUMNS = ("line_total", "country_code", "hour", "day_of_week", "month")


def _invoice_text() -> Column:
    return F.col("invoice").cast("string")


def rule_reason() -> Column:
    """First cleaning rule a line breaks, judged on its own values; null when none."""
    price = F.col("price").cast("double")
    quantity = F.col("quantity")
    return (F.when(_invoice_text().startswith("C"), F.lit("cancelled"))
             .when(F.col("customer_id").isNull(), F.lit("missing_customer"))
             .when(F.col("description").isNull(), F.lit("missing_description"))
             .when(F.col("country").isNull(), F.lit("missing_country"))
             .when(quantity.isNull() | (quantity <= 0), F.lit("bad_quantity"))
             .when(price.isNull() | F.isnan(price) | (price <= 0), F.lit("bad_price")))


def passes_rules() -> Column:
    """True when a line breaks none of the value rules (a pushed-down filter)."""
    price = F.col("price").cast("double")
    not_cancelled = F.coalesce(~_invoice_text().startswith("C"), F.lit(True))
    return (not_cancelled
            & F.col("customer_id").isNotNull()
            & F.col("description").isNotNull()
            & F.col("country").isNotNull()
            & (F.col("quantity") > 0)
            & (price > 0) & ~F.isnan(price))


def source_columns(df: DataFrame, order_col: str = ORDER_COL) -> list[str]:
    return [c for c in df.columns if c != order_col and c not in DERIVED_COLUMNS]


def drop_repeats(lines: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Keep one line per group equal in every source column: the smallest ``order_col``.

    Lines are dealt out by invoice and product before they are compared, as
    few are repeats and combining them earlier would hold most lines of a file
    in memory. A later grouping by both needs no further shuffle. Nulls
    compare equal as grouping keys.
    """
    cols = source_columns(lines, order_col)
    dealt = lines.repartition("invoice", "description")
    if order_col not in lines.columns:
        return dealt.dropDuplicates(cols)
    return dealt.groupBy(*cols).agg(F.min(order_col).alias(order_col))


def add_calendar_parts(lines: DataFrame) -> DataFrame:
    ts = F.col("invoice_date")
    return (lines.withColumn("hour", F.hour(ts))
                 .withColumn("day_of_week", weekday_name(ts))
                 .withColumn("month", F.month(ts.cast("date"))))


def parse_dates(lines: DataFrame) -> DataFrame:
    dtype = dict(lines.dtypes)["invoice_date"]
    return lines.withColumn("invoice_date", as_invoice_timestamp(dtype, F.col("invoice_date")))


def country_codes(lines: DataFrame) -> DataFrame:
    """Dictionary ``(country, country_code)``: 0-based rank of each country text by code point."""
    return code_point_codes(lines, "country", "country_code")


def finish_lines(kept: DataFrame, source_cols: list[str], order_col: str = ORDER_COL) -> DataFrame:
    """Parse dates and add line total and calendar parts to lines that survived cleaning."""
    lines = add_calendar_parts(parse_dates(kept))
    lines = lines.withColumn("line_total", F.col("quantity") * F.col("price"))
    ordered = ([order_col] if order_col in kept.columns else []) + source_cols
    return lines.select(*ordered, "line_total", "hour", "day_of_week", "month")


def clean_lines_uncoded(raw: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Clean lines without the country code (which depends on all surviving countries)."""
    require_columns(raw, REQUIRED_LINE_COLUMNS, "invoice lines")
    kept = drop_repeats(raw.where(passes_rules()), order_col)
    return finish_lines(kept, source_columns(raw, order_col), order_col)


def clean_lines(raw: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """The clean invoice lines with line total, country code and calendar parts.

    The country dictionary is taken from the lines that pass the value rules
    (repeat removal never removes a country) and broadcast after a size check.
    """
    require_columns(raw, REQUIRED_LINE_COLUMNS, "invoice lines")
    lines = clean_lines_uncoded(raw, order_col)
    codes = broadcast_if_small(country_codes(raw.where(passes_rules()).select("country")))
    cols = [c for c in lines.columns if c not in ("hour", "day_of_week", "month")]
    return (lines.join(codes, "country")
            .select(*cols, "country_code", "hour", "day_of_week", "month"))


def country_dictionary(clean: DataFrame) -> DataFrame:
    """Each surviving country text with its code and its number of clean lines."""
    return (clean.groupBy("country", "country_code")
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("country", "country_code", "line_count"))


def line_outcomes(raw: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Every raw line with ``reason``: the first rule it breaks, or 'kept'.

    Equal lines break the same value rules, so one window over the source
    columns finds, for the passing ones, whether an earlier copy exists.
    """
    require_columns(raw, REQUIRED_LINE_COLUMNS, "invoice lines")
    cols = source_columns(raw, order_col)
    first_copy = F.min(order_col).over(Window.partitionBy(*cols))
    reason = F.coalesce(rule_reason(),
                        F.when(F.col(order_col) > first_copy, F.lit("duplicate")),
                        F.lit(KEPT))
    return raw.withColumn("reason", reason)


def quarantine_lines(raw: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Dropped lines with all source columns and the first reason that applies."""
    return line_outcomes(raw, order_col).where(F.col("reason") != KEPT)


def rejection_summary(raw: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Exactly eight rows: each drop reason and 'kept', with count and share of raw lines."""
    spark = raw.sparkSession
    counts = (line_outcomes(raw, order_col).groupBy("reason")
              .agg(F.count(F.lit(1)).alias("line_count")))
    outcomes = spark.createDataFrame([(r, i) for i, r in enumerate(REASONS + (KEPT,))],
                                     "reason string, _pos int")
    total = F.sum("line_count").over(Window.partitionBy(F.lit(0)))
    return (outcomes.join(counts, "reason", "left")
            .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint"))
            .withColumn("share", F.col("line_count") / total)
            .orderBy("_pos").select("reason", "line_count", "share"))


def date_parse_failures(raw: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Distinct invoice date texts that do not parse, with line count and first position."""
    text = F.col("invoice_date").cast("string")
    return (raw.where(text.isNotNull() & parse_invoice_date(text).isNull())
            .groupBy(text.alias("invoice_date"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.min(order_col).alias("first_row_order")))


def duplicate_line_groups(raw: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Groups of two or more raw lines equal in every column but ``order_col``.

    Digests of the lines are counted first, so that only lines whose digest
    occurs again are compared and have their positions gathered.
    """
    cols = source_columns(raw, order_col)
    digests = raw.select(F.xxhash64(*cols).alias("_digest"))
    again = broadcast_if_small(digests.repartition("_digest").groupBy("_digest").count().where("count > 1").select("_digest"))
    return (raw.withColumn("_digest", F.xxhash64(*cols)).join(again, "_digest", "left_semi")
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(order_col).alias("first_row_order"),
                 F.array_sort(F.collect_list(order_col)).alias("row_orders"))
            .where(F.col("copies") >= 2)
            .select("first_row_order", "copies", "row_orders"))


def late_lines(raw: DataFrame, max_delay_seconds: int = 7 * 24 * 3600,
               order_col: str = ORDER_COL, rows_per_block: int = 1_000_000) -> DataFrame:
    """Lines dated more than ``max_delay_seconds`` before the latest date seen earlier in the file.

    The running maximum is computed in blocks of consecutive positions: each
    block takes a running maximum in its own task, and the small table of
    block maxima supplies the maximum of everything before the block.
    """
    dated = (parse_dates(raw.select(order_col, "invoice", "invoice_date"))
             .where(F.col("invoice_date").isNotNull()))
    stats = dated.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return dated.select(order_col, "invoice", "invoice_date",
                            F.col("invoice_date").alias("max_seen"),
                            F.lit(0).cast("bigint").alias("delay_seconds")).limit(0)
    blocks = max(1, -(-stats["n"] // rows_per_block), raw.sparkSession.sparkContext.defaultParallelism)
    width = max(1, -(-(stats["hi"] - stats["lo"] + 1) // blocks))
    with_block = dated.withColumn("_block", F.expr(f"({order_col} - {int(stats['lo'])}) div {int(width)}"))
    block_max = with_block.groupBy("_block").agg(F.max("invoice_date").alias("_bmax"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("_block", F.max("_bmax").over(earlier).alias("_prior"))
    within = Window.partitionBy("_block").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    seen = (with_block.withColumn("_local", F.max("invoice_date").over(within))
            .join(F.broadcast(prior), "_block")
            .withColumn("max_seen", F.greatest("_local", "_prior")))
    delay = F.expr("timestampdiff(SECOND, invoice_date, max_seen)")
    return (seen.where(F.col("max_seen").isNotNull())
            .withColumn("delay_seconds", delay.cast("bigint"))
            .where(F.col("delay_seconds") > max_delay_seconds)
            .select(order_col, "invoice", "invoice_date", "max_seen", "delay_seconds"))


# Reference SQL (DuckDB) for the clean lines over a view ``invoice_lines``.
CLEAN_LINES_SQL = r"""
WITH passed AS (
    SELECT * FROM invoice_lines
    WHERE NOT coalesce(starts_with(invoice, 'C'), false)
      AND customer_id IS NOT NULL AND description IS NOT NULL AND country IS NOT NULL
      AND quantity > 0 AND price > 0 AND NOT (isnan(price) OR CAST(price AS VARCHAR) IN ('nan', '-nan'))
), dedup AS (
    SELECT min(row_order) AS row_order, invoice, stock_code, description, quantity,
           invoice_date, price, customer_id, country
    FROM passed
    GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
), parsed AS (
    SELECT row_order, invoice, stock_code, description, quantity,
           CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_date,
           price, customer_id, country
    FROM dedup
), codes AS (
    SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS country_code
    FROM (SELECT DISTINCT country FROM parsed)
)
SELECT p.row_order, p.invoice, p.stock_code, p.description, p.quantity, p.invoice_date, p.price,
       p.customer_id, p.country, p.quantity * p.price AS line_total, c.country_code,
       CAST(hour(p.invoice_date) AS INTEGER) AS hour, dayname(p.invoice_date) AS day_of_week,
       CAST(month(p.invoice_date) AS INTEGER) AS month
FROM parsed p JOIN codes c USING (country)
"""

# Reference SQL (DuckDB) of the data-quality reports over ``invoice_lines``.
_ISO_SQL = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"
_US_SQL = r"'\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}'"
_PARSED_DATE_SQL = (f"CASE WHEN regexp_full_match(invoice_date, {_ISO_SQL}) "
                    f"THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') "
                    f"WHEN regexp_full_match(invoice_date, {_US_SQL}) "
                    f"THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END")

_OUTCOMES_SQL = f"""
WITH ruled AS (
    SELECT *, CASE WHEN starts_with(invoice, 'C') THEN 'cancelled'
                   WHEN customer_id IS NULL THEN 'missing_customer'
                   WHEN description IS NULL THEN 'missing_description'
                   WHEN country IS NULL THEN 'missing_country'
                   WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                   WHEN price IS NULL OR isnan(price) OR CAST(price AS VARCHAR) IN ('nan', '-nan') OR price <= 0
                        THEN 'bad_price' END AS rule
    FROM invoice_lines
), outcomes AS (
    SELECT row_order, coalesce(rule, CASE WHEN row_order > min(row_order) OVER (
               PARTITION BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country)
           THEN 'duplicate' END, 'kept') AS reason
    FROM ruled
)"""

QUARANTINE_LINES_SQL = _OUTCOMES_SQL + "\nSELECT row_order, reason FROM outcomes WHERE reason <> 'kept'"

REJECTION_SUMMARY_SQL = _OUTCOMES_SQL + """
, reasons AS (SELECT * FROM (VALUES ('cancelled'), ('missing_customer'), ('missing_description'),
    ('missing_country'), ('bad_quantity'), ('bad_price'), ('duplicate'), ('kept')) t(reason))
SELECT r.reason, coalesce(c.n, 0) AS line_count,
       coalesce(c.n, 0) / (SELECT count(*) FROM invoice_lines) AS share
FROM reasons r LEFT JOIN (SELECT reason, count(*) AS n FROM outcomes GROUP BY reason) c USING (reason)
"""

DATE_PARSE_FAILURES_SQL = f"""
SELECT invoice_date, count(*) AS line_count, min(row_order) AS first_row_order
FROM invoice_lines WHERE invoice_date IS NOT NULL AND ({_PARSED_DATE_SQL}) IS NULL
GROUP BY invoice_date
"""

DUPLICATE_LINE_GROUPS_SQL = """
SELECT min(row_order) AS first_row_order, count(*) AS copies, list_sort(list(row_order)) AS row_orders
FROM invoice_lines
GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
HAVING count(*) >= 2
"""

LATE_LINES_SQL = f"""
WITH dated AS (
    SELECT row_order, invoice, {_PARSED_DATE_SQL} AS invoice_date FROM invoice_lines
), seen AS (
    SELECT row_order, invoice, invoice_date,
           max(invoice_date) OVER (ORDER BY row_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM dated WHERE invoice_date IS NOT NULL
)
SELECT row_order, invoice, invoice_date, max_seen, date_diff('second', invoice_date, max_seen) AS delay_seconds
FROM seen WHERE max_seen IS NOT NULL AND date_diff('second', invoice_date, max_seen) > 604800
"""

COUNTRY_CODES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT country, country_code, count(*) AS line_count FROM clean GROUP BY country, country_code
"""
