"""Users over time: against SQL on the tables, and on a small change log."""

import pytest

from compare import assert_same, data_dir
from eventide.operators.history import in_force, row_versions
from eventide.plans import users

CASES = [
    (users.user_change_history, users.USER_CHANGE_HISTORY_SQL),
    (users.order_buyer_profile, users.ORDER_BUYER_PROFILE_SQL),
    (users.replica_reconciliation, users.REPLICA_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same(job(spark, base), base, sql)


def test_versions_and_the_one_in_force(spark):
    # Made-up changes of two users: (position, user, operation, name, time).
    log = [(1, 1, "UPDATE", "lost", 5), (2, 1, "INSERT", "ann", 10), (3, 1, "UPDATE", "ann", 30),
           (4, 1, "UPDATE", None, 20), (5, 1, "DELETE", None, 40), (6, 1, "UPDATE", "gone", 50),
           (7, 1, "INSERT", "bea", 45), (8, 1, "INSERT", "bee", 50), (9, 2, "INSERT", "cy", 7)]
    changes = spark.createDataFrame(log, "pos long, user long, op string, name string, ms long")
    versions = row_versions(changes, key="user", position=["pos"], values=["name"], time="ms")
    assert sorted(map(tuple, versions.collect())) == [
        (1, 1, "ann", 10, 30), (1, 2, None, 30, 40), (1, 3, "bea", 50, 50), (1, 4, "bee", 50, None),
        (2, 1, "cy", 7, None)]
    times = [(0, 1, 9), (1, 1, 10), (2, 1, 29), (3, 1, 30), (4, 1, 40), (5, 1, 50), (6, 2, 7), (7, 3, 7)]
    moments = spark.createDataFrame(times, "id long, user long, at long")
    found = in_force(moments, versions, key="user", at="at", row_id="id", values=["version", "name"])
    assert [tuple(r)[2:] for r in found.orderBy("id").collect()] == [
        (None, None), (1, "ann"), (1, "ann"), (2, None), (None, None), (4, "bee"), (1, "cy"), (None, None)]
