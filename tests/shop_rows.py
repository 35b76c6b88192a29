"""Small landed shop tables built in tests.

All names and values are made up for the tests, with round amounts so that
results can be worked out by hand.
"""

import datetime as dt

from martwright.sources.landed import SCHEMAS

T0 = dt.datetime(2018, 5, 1, 12, 0, 0)

# (order id, customer, date, status, [(method, cents)])
EXAMPLE_ORDERS = [
    (301, 11, "2019-04-03", "completed", [("coupon", 4000)]),
    (305, 11, "2019-05-03", "shipped", [("credit_card", 7000)]),
    (302, 12, "2019-04-15", "placed", [("gift_card", 1250)]),
    (310, 13, "2019-04-20", "completed", [("credit_card", 500), ("coupon", 700), ("gift_card", 900)]),
    (311, 13, "2019-04-30", "completed", [("bank_transfer", 3900)]),
    (320, 14, "2019-04-01", "completed", [("credit_card", 2000)]),
    (321, 14, "2019-04-11", "completed", [("credit_card", 4000)]),
    (322, 14, "2019-05-11", "returned", [("bank_transfer", 1000), ("coupon", 2000)]),
    (323, 14, "2019-05-21", "completed", [("gift_card", 5000)]),
    (324, 14, "2019-06-10", "completed", [("credit_card", 6000)]),
]
EXAMPLE_CUSTOMERS = [(11, "Runa", "T."), (12, "Iven", "S."), (13, "Oda", "W."), (14, "Kjell", "B."), (15, "Mirte", "V.")]


def landed_frames(spark, customers=EXAMPLE_CUSTOMERS, orders=EXAMPLE_ORDERS, extra_payments=()):
    cust = spark.createDataFrame([(i, f, l, T0) for i, f, l in customers], SCHEMAS["shop_customers"])
    ords = spark.createDataFrame(
        [(oid, cid, dt.date.fromisoformat(d), st, T0) for oid, cid, d, st, _ in orders],
        SCHEMAS["shop_orders"])
    pays, pid = [], 1
    for oid, _, _, _, plist in orders:
        for method, cents in plist:
            pays.append((pid, oid, method, cents, T0))
            pid += 1
    pays += list(extra_payments)
    payments = spark.createDataFrame(pays, SCHEMAS["shop_payments"])
    return cust, ords, payments
