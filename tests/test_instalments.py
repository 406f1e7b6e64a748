"""Part payments of made-up instalments add up, and re-sent rows change nothing."""

from ledgerlens.plans.history import settled_instalments
from ledgerlens.sources.schemas import schema_of

FIELDS = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
          "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"]


def test_part_payments(spark):
    sent = [(1, -50.0, -55.0, 100.0, 60.0), (1, -50.0, -45.0, 100.0, 40.0), (2, -20.0, None, 30.0, None),
            (3, -10.0, -12.0, 10.0, 4.0), (3, -10.0, -12.0, 10.0, 5.9999), (4, -5.0, -1.0, 8.0, 3.0), (5, -5.0, -7.0, 8.0, None)]
    rows = [dict(zip(FIELDS, (7, 8, 1.0, number, due, day, owed, amount))) for number, due, day, owed, amount in sent]
    schema = schema_of("installments_payments")
    table = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows + rows[:3]], schema)
    found = {r.NUM_INSTALMENT_NUMBER: (r.payments, r.paid, r.open_amount, r.settled_day, r.days_late)
             for r in settled_instalments(table).collect()}
    assert found == {1: (2, 100.0, 0.0, -45.0, 5.0), 2: (0, 0.0, 30.0, None, None), 3: (2, 9.9999, 0.0, -12.0, 0.0),
                     4: (1, 3.0, 5.0, None, None), 5: (0, 0.0, 8.0, None, None)}
