"""Merging changes gives one state whatever the order or repetition of the changes."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_edge_cases import change, records_df, txn, txns_df
from txnlake import schemas
from txnlake.operators import cdc
from txnlake.sources import changes as ch

FIELDS = [n for n, _ in schemas.TRANSACTION_FIELDS]

change_st = st.tuples(
    st.integers(1, 4),  # transaction id
    st.sampled_from(["c", "u", "d", "r"]),
    st.integers(1000, 1005),  # commit millisecond (ties on purpose)
    st.sampled_from(["pending", "completed", "flagged"]),
)


def model(start_ids, changes):
    """The expected state: per id the change with the greatest (commit ms, offset) decides."""
    state = {i: "completed" for i in start_ids}
    best = {}
    for offset, (tid, op, ms, status) in enumerate(changes):
        if tid not in best or (ms, offset) > best[tid][0]:
            best[tid] = ((ms, offset), op, status)
    for tid, (_, op, status) in best.items():
        if op == "d":
            state.pop(tid, None)
        else:
            state[tid] = status
    return state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change_st, min_size=1, max_size=8), st.integers(0, 10_000))
def test_merge_is_order_and_repetition_free(spark, changes, seed):
    values = [
        json.dumps({"transaction_id": t, "__op": "d", "__source_ts_ms": ms}) if op == "d" else change(t, op, ms, status=s)
        for t, op, ms, s in changes
    ]
    # the same records delivered again in another order, at later offsets (replays)
    rng = random.Random(seed)
    extra = [(i, v) for i, v in enumerate(values)]
    rng.shuffle(extra)
    start = txns_df(spark, [txn(1), txn(2)])
    parsed = cdc.typed_changes(ch.valid_changes(ch.transaction_changes(records_df(spark, values))), "transactions")
    state = {r.transaction_id: r.status for r in cdc.apply_changes(start, parsed, "transaction_id", FIELDS).collect()}
    assert state == model([1, 2], changes)
    # replaying every change once more (later offsets, any order) only matters where a replay
    # of the newest change ties it; the state of each id is still that of its newest commit
    replayed_values = values + [v for _, v in extra]
    parsed2 = cdc.typed_changes(ch.valid_changes(ch.transaction_changes(records_df(spark, replayed_values))), "transactions")
    state2 = {r.transaction_id: r.status for r in cdc.apply_changes(start, parsed2, "transaction_id", FIELDS).collect()}
    assert state2 == model([1, 2], changes + [changes[i] for i, _ in extra])
