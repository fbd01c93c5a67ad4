"""Property: insert-only loads match a plain Python model and are idempotent."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salesforge.plans import loading
from salesforge.sources.store import Store

KEYS = st.sampled_from(["a", "b", "c", "A", "a ", None])
BATCH = st.lists(st.tuples(KEYS, st.integers(0, 9)), max_size=8)


def _model(batches):
    """Rows land when their key (NULL matching NULL) is in no earlier batch."""
    stored, seen = [], set()
    for batch in batches:
        fresh = [row for row in batch if row[0] not in seen]
        stored.extend(fresh)
        seen.update(row[0] for row in batch if row[0] not in seen)
    return stored


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BATCH, min_size=1, max_size=3))
def test_loads_match_model_and_repeat_adds_nothing(spark, batches):
    store = Store.scratch(spark)
    stored = None
    for batch in batches:
        df = spark.createDataFrame(batch, "transaction_id string, v long")
        stored, _ = loading.load_incremental(store, "fct_transactions", df, "transaction_id")
    expected = sorted(_model(batches), key=str)
    assert sorted(map(tuple, stored.collect()), key=str) == expected
    again, audit = loading.load_incremental(
        store, "fct_transactions", spark.createDataFrame(batches[-1], "transaction_id string, v long"), "transaction_id"
    )
    assert audit.rows_new == 0 and sorted(map(tuple, again.collect()), key=str) == expected
