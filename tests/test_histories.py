"""Written histories: the order and number of batches don't matter, and only touched parts are rewritten."""

import datetime as dt
import itertools
import os
import random
import re
import tempfile

import pytest

from builders import document, frame, request, task
from compare import spark_rows
from signoff.operators import schedule
from signoff.plans import histories, risk
from signoff.session import qualified

DAY = dt.datetime(2025, 3, 1)


def extract(extract_id, pr_id, hour, **kw):
    return request(pr_id=pr_id, **kw) | {"extract_id": extract_id, "extract_date_time": DAY + dt.timedelta(hours=hour)}


def made_up_extracts(seed, count=60):
    rng = random.Random(seed)
    rows = [extract(k, f"PR{rng.randrange(20)}", rng.randrange(12), status=rng.choice(["Draft", "Finished", None])) for k in range(count)]
    return rows + rng.sample(rows, 6)


def newest(rows):
    """{pr_id: (extract_id, status, number of extracts)} by looking at all rows."""
    out = {}
    for pr in {r["pr_id"] for r in rows}:
        mine = {r["extract_id"]: r for r in rows if r["pr_id"] == pr}
        last = max(mine.values(), key=lambda r: (r["extract_date_time"], r["extract_id"]))
        out[pr] = (last["extract_id"], last["status"], len(mine))
    return out


@pytest.mark.parametrize("batches", [1, 4])
def test_any_order_and_number_of_batches_gives_the_same_table(spark, batches):
    rows = made_up_extracts(batches)
    table = histories.current_requests(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    random.Random(1).shuffle(rows)
    for k in range(batches):
        histories.merge_extracts(table, frame(spark, "request_extracts", rows[k::batches]))
    found = {r["pr_id"]: (r["extract_id"], r["status"], r["snapshots"]) for r in histories.current_rows(table).collect()}
    assert found == newest(rows)
    before = table._state()
    assert histories.merge_extracts(table, frame(spark, "request_extracts", rows)) == []
    assert table._state() == before


def test_only_touched_parts_are_rewritten(spark):
    rows = made_up_extracts(7)
    table = histories.current_requests(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    histories.merge_extracts(table, frame(spark, "request_extracts", rows))
    before = table._state()["folders"]
    late = extract(900, "PR3", -5, status="Scheduled")
    touched = histories.merge_extracts(table, frame(spark, "request_extracts", [late]))
    after = table._state()["folders"]
    assert [int(p) for p in after if after[p] != before[p]] == touched and len(touched) == 1
    assert {r["pr_id"]: (r["extract_id"], r["status"], r["snapshots"]) for r in histories.current_rows(table).collect()} == newest([*rows, late])


def test_whole_extracts_move_between_tasks_once(spark):
    table = histories.current_requests(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    histories.merge_extracts(table, frame(spark, "request_extracts", made_up_extracts(2)))
    plans = []
    combine = histories.merged_extracts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(histories, "merged_extracts", lambda *a: plans.append(combine(*a)) or plans[-1])
        histories.merge_extracts(table, frame(spark, "request_extracts", [extract(900, "PR3", 50)]))
    steps = plans[0]._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    moved = [s for s in steps if re.match(r"\(\d+\) Exchange", s) and ("_rest#" in s or "description#" in s)]
    assert len(moved) == 1


def test_new_files_are_merged_and_refreshed_ones_begin_anew(spark):
    source, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), qualified(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    path = os.path.join(source, "request_extracts.parquet")
    count = lambda: histories.follow_extracts(spark, path, root).count()
    frame(spark, "request_extracts", [extract(1, "PR1", 0)]).write.parquet(path)
    assert count() == 1
    frame(spark, "request_extracts", [extract(2, "PR2", 0)]).write.mode("append").parquet(path)
    assert count() == 2 and count() == 2
    frame(spark, "request_extracts", [extract(3, "PR3", 0)]).write.mode("overwrite").parquet(path)
    assert count() == 1 and count() == 1


def test_conflicts_equal_all_pairs_in_a_busy_place(spark):
    rng = random.Random(5)
    hour = lambda h: None if h is None else DAY + dt.timedelta(hours=h)
    rows = []
    for k in range(300):
        start = rng.choice([0, 0, rng.randrange(200), None])
        length = rng.choice([1, 1, 5, 90, 0, -2])
        rows.append(extract(k, f"PR{k}", 0, repository_name=rng.choice(["busy"] * 5 + ["calm", "NS", None]), status=rng.choice(["Draft", None, "Cancelled"]),
                            scheduled_start_date_time=hour(start), scheduled_end_date_time=hour(None if start is None else start + length)))
    live = [(r["pr_id"], r["repository_name"], r["scheduled_start_date_time"], r["scheduled_end_date_time"]) for r in rows
            if r["status"] != "Cancelled" and r["repository_name"] not in ("NS", None) and r["scheduled_start_date_time"] and r["scheduled_start_date_time"] < r["scheduled_end_date_time"]]
    want = {}
    for a, b in itertools.combinations(live, 2):
        if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]:
            want[a[0]], want[b[0]] = want.get(a[0], 0) + 1, want.get(b[0], 0) + 1
    found = schedule.schedule_conflicts(frame(spark, "request_extracts", rows)).collect()
    assert {r["pr_id"]: r["conflicts"] for r in found} == want and len(want) > 60


def decided(k, hour, status, **kw):
    first = extract(2 * k, f"PR{k}", hour, status="In Review", **kw)
    return [first, first | {"extract_id": 2 * k + 1, "extract_date_time": DAY + dt.timedelta(hours=hour + 5), "status": status}]


@pytest.fixture(scope="module")
def history():
    """Made-up requests of which one team's are mostly rejected; the last twenty are open."""
    rng = random.Random(9)
    rows = []
    for k in range(260):
        team = rng.choice(["Careful", "Hasty"])
        rejected = rng.random() < (0.85 if team == "Hasty" else 0.1)
        status = "Scheduled" if k >= 240 else "Rejection" if rejected else "Finished"
        rows += decided(k, 3 * k, status, author_support_group=team, submit_date_time=DAY + dt.timedelta(hours=3 * k))
    return rows


def test_later_rows_change_no_feature(spark, history):
    part = [r for r in history if int(r["pr_id"][2:]) < 40]
    docs = [document(doc_id=k, pr_id=f"PR{k}", work_info_type="Work Instruction", notes="n" * 30, submit_date_time=DAY) for k in range(20)]
    tasks = [task(k, parent_id=f"PR{k}") for k in range(10)]
    late = DAY + dt.timedelta(days=90)
    features = lambda e, d, t: {r[0]: r for r in spark_rows(risk.request_features(
        frame(spark, "request_extracts", e), frame(spark, "work_documents", d), frame(spark, "work_tasks", t)).drop("decided_at", "label"))}
    before = features(part, docs, tasks)
    more = [document(doc_id=100 + k, pr_id=f"PR{k}", work_info_type="Backout Steps", notes="n" * 30, submit_date_time=late) for k in range(40)]
    later = [task(100 + k, parent_id=f"PR{k}") | {"closed_date_time": late} for k in range(40)]
    after = features(part + [extract(9000 + k, f"PR{k}", 2000, status="Rejection", impact="Low") for k in range(60)], docs + more, tasks + later)
    assert {k: after[k] for k in before} == before
    assert any(r[-1] for r in before.values())


def test_risk_is_judged_on_later_requests(spark, history):
    extracts = frame(spark, "request_extracts", history)
    current = frame(spark, "request_extracts", [r for r in history if r["extract_id"] % 2])
    found = risk.rejection_risk_scores(extracts, current, frame(spark, "work_documents", []), frame(spark, "work_tasks", [])).collect()
    assert {r["pr_id"] for r in found} == {f"PR{k}" for k in range(240, 260)}
    assert all(r["model_accuracy"] > 0.75 for r in found)
    team = {r["pr_id"]: r["author_support_group"] for r in history}
    mean = lambda name: sum(r["rejection_risk"] for r in found if team[r["pr_id"]] == name) / sum(team[r["pr_id"]] == name for r in found)
    assert mean("Hasty") > 0.6 > 0.4 > mean("Careful")
