from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridgeline.operators.dedup import copy_groups, dedup_exact, dedup_features

SCHEMA = "row_id bigint, name string, power string, seats double, selling_price bigint"
cell = st.sampled_from
row = st.tuples(cell(["a", "A", "a ", None]), cell(["74 bhp", "74.0 bhp", None]), cell([5.0, 7.0, None]),
                cell([100, 200, None]))


def first_per_group(rows, key):
    kept = {}
    for r in sorted(rows, key=lambda r: r[0]):
        kept.setdefault(key(r), r)
    return sorted(kept.values())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60), st.integers(1, 5))
def test_dedup_equals_brute_force(spark, cells, parts):
    rows = [(i * 7 % 101, *c) for i, c in enumerate(cells)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    exact = sorted(tuple(r) for r in dedup_exact(df).collect())
    features = sorted(tuple(r) for r in dedup_features(df).collect())
    assert exact == first_per_group(rows, lambda r: r[1:])
    assert features == first_per_group(rows, lambda r: r[1:4])
    groups = {g["first_key"]: g for g in copy_groups(df).collect()}
    for first in first_per_group(rows, lambda r: r[1:4]):
        members = [r for r in rows if r[1:4] == first[1:4]]
        g = groups[first[0]]
        assert g["n_rows"] == len(members)
        assert g["n_labels"] == len({r[4] for r in members})
        assert g["kept_label"] == first[4]
