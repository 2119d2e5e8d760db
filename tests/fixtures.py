"""Small hand-built inputs for edge cases; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from tillroll.schemas import RAW_CUSTOMERS, RAW_PRODUCTS, RAW_TRANSACTIONS

ARRIVAL = dt.datetime(2025, 4, 1, 12, 0, 0)


def products(spark, rows=None):
    rows = rows or [(1, "Lamp", "Toys", 10.00), (2, "Desk", "Toys", 25.50), (3, "Lamp", "Toys", 4.25), (4, "Kite", "Toys", 99.99)]
    return spark.createDataFrame(rows, RAW_PRODUCTS)


def customers(spark, rows=None):
    rows = rows or [
        (1, "Ann", "Akron", "Ohio", "2023-01-01", "Basic"),
        (2, "Bob", "Provo", "Utah", "2024-06-01", "Basic"),
        (3, "Cy", "Dayton", "Ohio", "2025-04-10", "Gold"),
        (4, "Di", "Ames", "Iowa", "2022-05-05", "Plus"),
    ]
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def sales(spark, rows=None):
    rows = rows or [
        (1, 1, 1, 2, "2024-12-15"),
        (2, 2, 1, 1, "2025-03-31"),
        (3, 3, 2, 4, "2024-12-31"),
        (4, 2, 3, 2, "2024-12-30"),
        (5, 1, 3, 5, "2024-11-02"),
    ]
    return spark.createDataFrame([(*r, ARRIVAL) for r in rows], RAW_TRANSACTIONS)


LABELS = [1, 1, 1, 0, 0, 1, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.7, 0.6, 0.5, 0.4, 0.1]
