"""Key profile: exact row and null counts, distinct estimates within 5%."""

from blotter.plans import integrity
from oracle import duck_rows


def test_approx_distinct_within_five_percent(spark, medium):
    got = {(r.table_name, r.column_name): r for r in integrity.approx_key_profile(spark, medium).collect()}
    assert len(got) == sum(len(c) for c in integrity.PROFILED.values())
    for (table, column), r in got.items():
        _, rows = duck_rows(medium, f"SELECT count(*) AS n, count(*) FILTER (WHERE {column} IS NULL) AS z, "
                                    f"count(DISTINCT {column}) AS d FROM {table}")
        exact = rows[0]
        assert (r.n_rows, r.n_null) == (exact["n"], exact["z"]), (table, column)
        assert abs(r.approx_distinct - exact["d"]) <= 0.05 * exact["d"], (table, column, r.approx_distinct, exact["d"])
