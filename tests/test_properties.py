"""Properties checked on random made-up landing lines against a brute-force ranking."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vellum.operators.dedupe import latest_lines
from vellum.operators.merge import apply_batches, merge_entity
from vellum.schemas import ORDERS, raw_table_schema

DAYS = [dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 1, 21)]
text = st.one_of(st.none(), st.sampled_from(["", "a", "A", "b", " a", "é", "z", "10", "9"]))
stamp = st.one_of(st.none(), st.sampled_from(["2024-01-01T00:00:00", "2024-01-02T00:00:00", "2024-01-02 00:00:00"]))
line = st.tuples(st.sampled_from(["O1", "O2", "O3"]), text, text, text, text, stamp, st.sampled_from(DAYS))


def brute_force_winners(lines):
    def parsed(ts):
        return ts if ts and "T" in ts else None

    def key(row):
        # Greatest first; None ranks lowest.  Text compares by code point, as UTF-8 bytes do.
        return (row[6], parsed(row[5]) is not None, parsed(row[5]) or "",
                *[(v is not None, v or "") for v in row[1:6]])

    best = {}
    for row in lines:
        if row[0] not in best or key(row) > key(best[row[0]]):
            best[row[0]] = row
    return {k: tuple(v) for k, v in best.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=12))
def test_newest_line_matches_brute_force(spark, lines):
    df = spark.createDataFrame(lines, raw_table_schema(ORDERS)).repartition(3)
    got = {r["order_id"]: tuple(r) for r in latest_lines(df, ORDERS).collect()}
    assert got == brute_force_winners(lines)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=12), st.permutations(DAYS))
def test_batches_in_any_order_equal_one_pass(spark, lines, order):
    schema = raw_table_schema(ORDERS)
    state = None
    for day in order:
        batch = [r for r in lines if r[6] == day]
        if batch:
            state = apply_batches(ORDERS, state, spark.createDataFrame(batch, schema))
    one_pass = merge_entity(ORDERS, None, spark.createDataFrame(lines, schema))
    assert sorted(state.collect()) == sorted(one_pass.collect())
