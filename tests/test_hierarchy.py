"""Management chains on hand-built directories with cycles, self-links and dangling managers."""

import random

from builders import frame, worker
from signoff.operators.hierarchy import credit_managers, management_chain


def test_chain_statuses(spark):
    rows = [
        worker(1, "top", None), worker(2, "a", 1), worker(3, "b", 2),     # 3 -> 2 -> 1 (top)
        worker(4, "d", 99),                                               # dangling manager
        worker(5, "e", 4),                                                # ends at a dangling record
        worker(6, "c1", 7), worker(7, "c2", 6), worker(8, "tail", 6),     # cycle 6 <-> 7, 8 runs into it
        worker(9, "self", 9),                                             # names itself
    ]
    got = {r["worker_id"]: (r["status"], r["depth"], r["top_worker_id"])
           for r in management_chain(frame(spark, "workers", rows)).collect()}
    assert got[1] == ("top", 0, 1)
    assert got[3] == ("top", 2, 1)
    assert got[4] == ("dangling", 0, 4)
    assert got[5] == ("dangling", 1, 4)
    for w in (6, 7, 8, 9):
        assert got[w] == ("cycle", None, None)


def test_long_chain_needs_few_rounds(spark):
    rows = [worker(1, "w1", None)] + [worker(i, f"w{i}", i - 1) for i in range(2, 201)]
    got = {r["worker_id"]: r["depth"] for r in management_chain(frame(spark, "workers", rows)).collect()}
    assert got[200] == 199 and got[1] == 0


def _credited(spark, managers, held):
    """{manager: sum} of what the records below each manager hold."""
    workers = frame(spark, "workers", [worker(i, f"w{i}", m) for i, m in managers.items()])
    own = spark.createDataFrame(list(held.items()), "worker_id bigint, n bigint")
    return {r["worker_id"]: r["n"] for r in credit_managers(workers, own, ["n"]).collect()}


def test_credits_stop_at_repeats(spark):
    managers = {1: None, 2: 1, 6: 7, 7: 6, 8: 6, 9: 9}
    # 8 leads into the cycle 6 <-> 7, whose members stand above one another; 9 names itself.
    assert _credited(spark, managers, {1: 1, 2: 10, 6: 100, 7: 1000, 8: 10000, 9: 5}) == {
        1: 10, 2: 0, 6: 11000, 7: 10100, 8: 0, 9: 0
    }


def _walk(managers, w):
    """Brute force: records reached from ``w`` by following managers, stopping at the end or a repeat."""
    seen, out, cur = {w}, set(), managers.get(w)
    while cur is not None and cur in managers and cur not in seen:
        out.add(cur)
        seen.add(cur)
        cur = managers.get(cur)
    return out


def test_credits_match_a_plain_walk_on_a_random_directory(spark):
    rng = random.Random(11)
    n = 120
    managers = {}
    for i in range(1, n + 1):
        roll = rng.random()
        if roll < 0.1:
            managers[i] = None                     # top of a hierarchy
        elif roll < 0.15:
            managers[i] = n + rng.randint(1, 5)    # manager missing from the directory
        elif roll < 0.18:
            managers[i] = i                        # names itself
        else:
            managers[i] = rng.randint(1, n)        # may close cycles of any length
    held = {i: rng.randint(1, 1000) for i in managers if rng.random() < 0.7}
    want = dict.fromkeys(managers, 0)
    for w, n_held in held.items():
        for a in _walk(managers, w):
            want[a] += n_held
    assert _credited(spark, managers, held) == want


def test_long_chain_is_summed_to_its_top(spark):
    managers = {i: i - 1 or None for i in range(1, 201)}
    assert _credited(spark, managers, dict.fromkeys(managers, 1)) == {i: 200 - i for i in managers}


def test_credits_of_a_directory_without_managers(spark):
    assert _credited(spark, {1: None, 2: None}, {1: 3}) == {1: 0, 2: 0}
