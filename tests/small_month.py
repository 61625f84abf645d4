"""A made-up retail month of two daily files, with results worked out by hand.

One customer is inactive, one order is not paid, one is sent twice, one line has a
negative price, and one order has two lines and two refunds.
"""

CUSTOMERS = [("K-10", "Nantes", "yes"), ("K-11", "Lille", "0"), ("K-12", "Brest", "T"), ("K-13", "Nantes", "y")]
REFUNDS = [("B-203", "-4.10", "2025-03-20"), ("B-203", "-0.90", "2025-03-21"), ("B-777", "-3", "2025-03-21")]
FIRST_FILE, SECOND_FILE = "orders_2025-03-14.json", "orders_2025-03-15.json"

#: order, customer, channel, creation time, status, items (SKU, quantity, price), by file.
ORDERS = {
    FIRST_FILE: [
        ("B-201", "K-10", "phone", "2025-03-14 08:15:00", "paid", [("MUG", "3", "4.25")]),
        ("B-202", "K-11", "store", "2025-03-14 09:00:00", "paid", [("LAMP", "1", "40")]),
        ("B-203", "K-12", "marketplace", "2025-03-14 19:45:10", "paid", [("RUG", "1", "55.50"), ("MAT", "2", "6.00")]),
    ],
    SECOND_FILE: [
        ("B-204", "K-13", "phone", "2025-03-15 07:05:00", "PAID", [("CUP", "5", "1.20"), ("VOID", "1", "-1.20")]),
        ("B-205", "K-10", "store", "2025-03-15 10:00:00", "failed", [("POT", "1", "9.99")]),
        ("B-201", "K-10", "phone", "2025-03-14 08:15:00", "paid", [("MUG", "3", "4.25")]),
    ],
}

CLEAN = [
    ("B-201", "K-10", "Nantes", "phone", "2025-03-14", 3, 12.75),
    ("B-203", "K-12", "Brest", "marketplace", "2025-03-14", 1, 55.5),
    ("B-204", "K-13", "Nantes", "phone", "2025-03-15", 5, 6.0),
]
DAILY = [
    ("2025-03-14", "Brest", "marketplace", 1, 1, 1, 55.5, -5.0, 50.5),
    ("2025-03-14", "Nantes", "phone", 1, 1, 3, 12.75, 0.0, 12.75),
    ("2025-03-15", "Nantes", "phone", 1, 1, 5, 6.0, 0.0, 6.0),
]
