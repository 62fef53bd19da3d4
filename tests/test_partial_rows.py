"""Loading rows that omit fields. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from txnlake.sources.partial import complete_rows, default_uses

NOW = dt.datetime(2024, 5, 1, 12)


def load(spark, table, *texts):
    return complete_rows(spark.createDataFrame([(t,) for t in texts], "row_json string"), table, NOW)


def test_only_omitted_fields_take_defaults(spark):
    sent = '{"account_id": 1, "balance": 12345678901.07, "currency": null, "created_at": "2024-01-02T03:04:05.000006Z"}'
    got = load(spark, "accounts", sent, '{"account_id": 2}')
    one, two = got.orderBy("account_id").collect()
    assert (one.balance, one.currency, one.status) == (Decimal("12345678901.07"), None, "active")
    assert one.created_at == dt.datetime(2024, 1, 2, 3, 4, 5, 6) and one.updated_at == NOW and one.email is None
    assert (two.balance, two.currency, two.country, two.created_at) == (Decimal("0.00"), "USD", "USA", NOW)
    uses = {(r.row_id, r.field_name): r.value for r in default_uses(got, "accounts").collect()}
    assert {f for i, f in uses if i == 1} == {"status", "country", "updated_at"}
    assert uses[2, "balance"] == "0.00" and uses[2, "updated_at"] == "2024-05-01 12:00:00"


def test_flags_and_payments(spark):
    [flag] = load(spark, "fraud_flags", '{"flag_id": 1, "reviewed": null}').collect()
    assert (flag.flagged_by, flag.reviewed, flag.defaulted) == ("system", None, ["flagged_by", "created_at"])
    [payment] = load(spark, "payments", '{"payment_id": 1, "fee": 0.5}').collect()
    assert (payment.fee, payment.status, payment.completed_at) == (Decimal("0.50"), "initiated", None)


@pytest.mark.parametrize("text", ["not json", "[1]", None, '{"payment_id": "x"}', '{"payment_id": 1, "created_at": "soon"}'])
def test_rows_that_cannot_be_inserted_fail_the_load(spark, text):
    with pytest.raises(Exception):
        load(spark, "payments", text).collect()
