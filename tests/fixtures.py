"""Small invoice-line tables with the edge cases cleaning must handle."""

from __future__ import annotations

LINE_SCHEMA = ("row_order bigint, invoice string, stock_code string, description string, quantity bigint, "
               "invoice_date string, price double, customer_id bigint, country string")

# row_order, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
GOLDEN_LINES = [
    (1, "1001", "A1", "TEA CUP", 2, "2024-01-01 09:15:00", 10.0, 1, "Norway"),
    (2, "1001", "B1", "SAUCER", 2, "2024-01-01 09:15:00", 5.0, 1, "Norway"),
    (3, "1001", "B1", "SAUCER", 2, "2024-01-01 09:15:00", 5.0, 1, "Norway"),
    (4, "1002", "A1", "TEA CUP", 1, "2024-02-02 14:00:00", 10.0, 1, "France"),
    (5, "1002", "B1", "SAUCER", 1, "2024-02-02 14:00:00", 5.0, 1, "France"),
    (6, "C1003", "A1", "TEA CUP", 1, "2024-02-03 10:00:00", 10.0, 1, "Austria"),
    (7, "c1004", "D1", "LAMP", 5, "2024-01-07 11:00:00", 100.0, 2, "France"),
    (8, "1005", "D1", "LAMP", 6, "not a date", 100.0, 3, "Brazil"),
    (9, "1006", "A1", "TEA CUP", 1, "2024-03-05 12:00:00", 10.0, None, "France"),
    (10, "1007", "A1", None, 1, "2024-03-05 12:00:00", 10.0, 4, "France"),
    (11, "1008", "A1", "TEA CUP", 1, "2024-03-05 12:00:00", 10.0, 4, None),
    (12, "1009", "A1", "TEA CUP", -1, "2024-03-05 12:00:00", 10.0, 4, "France"),
    (13, "1010", "A1", "TEA CUP", 1, "2024-03-05 12:00:00", 0.0, 4, "France"),
    (14, None, "E1", "VASE", 1, "2025-01-06 08:00:00", 20.0, 5, "Norway"),
    (15, "1011", "E1", "VASE", 1, "2024-01-09 08:00:00", 20.0, 5, "Norway"),
    (16, "1011", "E2", "VASE", 1, "2024-01-09 08:00:00", 20.0, 5, "Norway"),
    (17, "1012", "A1", "TEA CUP", 1, "2024-03-05 12:00:00", float("nan"), 4, "France"),
]


def golden(spark):
    return spark.createDataFrame(GOLDEN_LINES, LINE_SCHEMA)
