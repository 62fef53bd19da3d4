"""Fields that change their JSON type. All messages are made up for the test."""

from tests.test_edge_cases import change, records_df
from txnlake.operators.evolution import type_changes


def test_reports_each_type_of_changed_fields_only(spark):
    sent = [change(1, ts=1000), change(2, ts=3000, amount="12.5"), change(3, ts=2000, amount=7), change(4, amount=None)]
    sent += [change(5, ts=4000, note={"a": 1}), change(6, ts=5000, note=[1]), change(7, ts=6000, note=True), "broken", None]
    got = {(r.field_name, r.json_type): (r.message_count, r.first_commit.timestamp() % 60) for r in
           type_changes(records_df(spark, sent)).collect() if r.field_name != "amount" or r.json_type == "string"}
    assert got == {("amount", "string"): (1, 3), ("note", "object"): (1, 4), ("note", "array"): (1, 5), ("note", "boolean"): (1, 6)}


def test_nothing_changed(spark):
    assert type_changes(records_df(spark, [change(1), change(2, amount=None), change(3, amount=4)])).count() == 0
