"""Small hand-made tables with known answers.

All names, invoices and amounts are made up for the tests.
"""

import datetime as dt

from ledgerlens import schema as S

# Raw lines covering every cleaning rule: padding and case, a repeat, a row
# equal to another only after cleaning, zero and negative quantities, junk
# amounts on rejected rows, impossible and missing dates, a missing quantity,
# apostrophes and hyphens, a null client.
RAW_ROWS = [
    ("A1", "2024-01-05", " ann cafe ", "BEAN sprout", "kg", 2.0, "$1,200.50"),
    ("A1", "2024-01-05", " ann cafe ", "BEAN sprout", "kg", 2.0, "$1,200.50"),
    ("A1", "2024-01-05", "Ann Cafe", "Bean Sprout", "Kg", 2.0, "1200.50"),
    ("A2", "2024-01-06", "Bay Thai", "Tofu", "box", 0.0, "0"),
    ("A3", "not a date", "Bay Thai", "Tofu", "box", -1.0, "junk"),
    ("A3", "not a date", "Bay Thai", "Tofu", "box", -1.0, "junk"),
    ("A4", "2024-02-30", "Bay Thai", "Tofu", "box", 1.0, "5"),
    ("A5", None, "Bay Thai", "Tofu", "box", 1.0, "5"),
    ("A6", "2024-02-01", "Bay Thai", "Tofu", "box", None, "5"),
    ("A7", "2024-02-02", "o'brien's (north)", "stir-fry mix", "10kg bag", 1.5, None),
    ("A8", "2024-02-03", None, "Tofu", "box", 1.0, "5"),
]


def raw_frame(spark, rows=RAW_ROWS):
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def _line(invoice, client, day, product, quantity, amount):
    return (invoice, dt.datetime.fromisoformat(day), client, product, "Each", float(quantity), float(amount))


# Five invoices of three clients over four products.
SALES_ROWS = [
    _line("I1", "Ann Cafe", "2024-01-05", "Rice", 2, 20),
    _line("I1", "Ann Cafe", "2024-01-05", "Tofu", 1, 5),
    _line("I1", "Ann Cafe", "2024-01-05", "Basil", 1, 3),
    _line("I2", "Ann Cafe", "2024-03-10", "Rice", 4, 40),
    _line("I2", "Ann Cafe", "2024-03-10", "Tofu", 2, 10),
    _line("I3", "Bay Thai", "2024-01-20", "Rice", 10, 100),
    _line("I3", "Bay Thai", "2024-01-20", "Tofu", 3, 15),
    _line("I3", "Bay Thai", "2024-01-20", "Basil", 2, 6),
    _line("I4", "Bay Thai", "2024-02-02", "Prawn", 5, 150),
    _line("I5", "Cove Bar", "2024-02-14", "Basil", 1, 3),
    _line("I5", "Cove Bar", "2024-02-14", "Prawn", 1, 30),
]


def sales_frame(spark, rows=SALES_ROWS):
    return spark.createDataFrame(rows, S.SALES_SCHEMA)
