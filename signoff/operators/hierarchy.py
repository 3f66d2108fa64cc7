"""Management hierarchy: whole chains, not just one hop.

The directory forms a functional graph (each record names at most one
manager), which may contain dangling links and cycles. Chains are resolved
with distributed iterations whose count grows with the depth of the
hierarchy, never with its size:

* :func:`management_chain` uses pointer doubling: every round each record
  jumps to its current target's target, so after ``k`` rounds it has
  followed ``2**k`` links. A round that finishes no chain proves that the
  remaining records run into a cycle.
* :func:`credit_managers` sums figures up the hierarchy the same way, one row
  per record in every round, and treats each cycle as a group.

Each round is checkpointed into the session's checkpoint folder to cut the
lineage; the driver only sees one count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signoff.session import checkpoint_root


def _links(workers: DataFrame) -> DataFrame:
    """Per record: the manager when that manager is a record, and how a chain ending here ends."""
    w = workers.select("worker_id", "manager_worker_id")
    m = workers.select(F.col("worker_id").alias("_m"))
    return w.join(m, w["manager_worker_id"] == m["_m"], "left").select(
        "worker_id",
        F.col("_m").alias("next_id"),
        F.when(F.col("manager_worker_id").isNull(), F.lit("top")).otherwise(F.lit("dangling")).alias("end_status"),
    )


def management_chain(workers: DataFrame) -> DataFrame:
    """Per record: how its chain ends ('top', 'dangling' or 'cycle'), its depth and last record."""
    spark = workers.sparkSession
    checkpoint_root(spark)
    links = _links(workers).checkpoint()
    nxt = links.select(F.col("worker_id").alias("_t"), F.col("next_id").alias("_tn"))
    # State: the record reached after `depth` links, and whether it ends the chain.
    state = (
        links.join(nxt, links["next_id"] == nxt["_t"], "left")
        .select(
            "worker_id",
            F.coalesce("next_id", "worker_id").alias("target"),
            F.when(F.col("next_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
            (F.col("next_id").isNull() | F.col("_tn").isNull()).alias("done"),
        )
        .checkpoint()
    )
    done_count = state.filter("done").count()
    while True:
        finished = state.filter("done")
        open_ = state.filter(~F.col("done"))
        hop = state.select(
            F.col("worker_id").alias("_w"), F.col("target").alias("_tt"), F.col("depth").alias("_td"), F.col("done").alias("_tdone")
        )
        jumped = open_.join(hop, open_["target"] == hop["_w"], "inner").select(
            "worker_id",
            F.col("_tt").alias("target"),
            (F.col("depth") + F.col("_td")).alias("depth"),
            F.col("_tdone").alias("done"),
        )
        state = finished.unionByName(jumped).checkpoint()
        now_done = state.filter("done").count()
        if now_done == done_count:
            break
        done_count = now_done
    ends = links.select(F.col("worker_id").alias("_e"), "end_status")
    out = state.join(ends, state["target"] == ends["_e"], "left")
    return out.select(
        "worker_id",
        F.when(F.col("done"), F.col("end_status")).otherwise(F.lit("cycle")).alias("status"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("target")).alias("top_worker_id"),
    )


def _double_jumps(walks: DataFrame) -> DataFrame:
    """Every walk (worker_id, target, smallest record met ``low``) followed twice as far."""
    hop = walks.select(F.col("worker_id").alias("_w"), F.col("target").alias("_t"), F.col("low").alias("_l"))
    return (
        walks.join(hop, F.col("target") == F.col("_w"))
        .select("worker_id", F.col("_t").alias("target"), F.least("low", "_l").alias("low"))
        .checkpoint()
    )


def cycle_members(links: DataFrame) -> DataFrame:
    """(worker_id, cycle) for the records that lie on a cycle; ``cycle`` is its smallest member.

    ``links`` has worker_id and next_id, of walks that never end. Jumps are doubled until the records they
    land on no longer get fewer: those are the cycles. Walks among them alone then find each smallest member.
    """
    start = links.select("worker_id", F.col("next_id").alias("target"), F.col("next_id").alias("low")).checkpoint()
    walks, before, now = start, None, start.select("target").distinct().count()
    while now != before:
        walks, before = _double_jumps(walks), now
        now = walks.select("target").distinct().count()
    members = walks.select(F.col("target").alias("worker_id")).distinct()
    walks = start.join(members, "worker_id", "left_semi").checkpoint()
    total = F.sum(F.col("low").cast("decimal(38,0)"))
    before, now = None, walks.agg(total).first()
    while now != before:
        walks, before = _double_jumps(walks), now
        now = walks.agg(total).first()
    return walks.select("worker_id", F.col("low").alias("cycle"))


def sums_below(links: DataFrame, own: DataFrame, values: list[str]) -> DataFrame:
    """Per record, ``values`` of ``own`` summed over itself and all records below it.

    ``links`` has every record with its next_id, NULL at the end of its walk; no walk may be endless.
    Each round adds the sums of the records that stand as far below as the sums so far reach down, so the
    distance doubles and no table is ever longer than the directory.
    """
    amounts = [F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(v) for v in values]
    state = links.join(own, "worker_id", "left").select("worker_id", F.col("next_id").alias("target"), *amounts).checkpoint()
    while not state.filter(F.col("target").isNotNull()).isEmpty():
        lower = (
            state.filter(F.col("target").isNotNull())
            .groupBy(F.col("target").alias("_to"))
            .agg(*[F.sum(v).alias(f"_{v}") for v in values])
        )
        hop = state.select(F.col("worker_id").alias("_w"), F.col("target").alias("_t"))
        state = (
            state.join(lower, F.col("worker_id") == F.col("_to"), "left")
            .join(hop, F.col("target") == F.col("_w"), "left")
            .select(
                "worker_id", F.col("_t").alias("target"),
                *[(F.col(v) + F.coalesce(F.col(f"_{v}"), F.lit(0))).alias(v) for v in values],
            )
            .checkpoint()
        )
    return state.drop("target")


def credit_managers(workers: DataFrame, own: DataFrame, values: list[str]) -> DataFrame:
    """(worker_id, ``values``): what the records under each manager hold in ``own``, the manager's own left out.

    A record counts once for every manager above it. The members of a cycle stand above one another, so
    each is credited with all that leads into the cycle and all that its other members hold.
    """
    spark = workers.sparkSession
    checkpoint_root(spark)
    links = _links(workers).select("worker_id", "next_id").checkpoint()
    endless = management_chain(workers).filter(F.col("status") == F.lit("cycle")).select("worker_id")
    members = cycle_members(links.join(endless, "worker_id", "left_semi")).checkpoint()
    # A cycle's members end the walks that run into it.
    trees = links.join(members, "worker_id", "left").select(
        "worker_id", F.when(F.col("cycle").isNull(), F.col("next_id")).alias("next_id")
    )
    sums = sums_below(trees, own, values).join(members, "worker_id", "left").checkpoint()
    rings = sums.filter(F.col("cycle").isNotNull()).groupBy(F.col("cycle").alias("_ring")).agg(
        *[F.sum(v).alias(f"_{v}") for v in values]
    )
    held = own.select("worker_id", *[F.col(v).alias(f"_own_{v}") for v in values])
    return (
        sums.join(rings, F.col("cycle") == F.col("_ring"), "left")
        .join(held, "worker_id", "left")
        .select(
            "worker_id",
            *[(F.coalesce(f"_{v}", v) - F.coalesce(F.col(f"_own_{v}"), F.lit(0))).cast("bigint").alias(v) for v in values],
        )
    )


def readiness_by_management_chain(report: DataFrame, workers: DataFrame, ready: F.Column) -> DataFrame:
    """Approval readiness credited to every manager above each author.

    Report rows are first counted per matching directory record (all and
    ready), then those counts are summed up the hierarchy.
    """
    matches = (
        workers.filter(F.col("account").isNotNull())
        .select("worker_id", F.upper("account").alias("_key"))
    )
    checkpoint_root(workers.sparkSession)
    per_record = (
        report.select(F.upper("author_id").alias("_key"), ready.alias("_ready"))
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("report_rows"), F.count_if("_ready").alias("ready_rows"))
        .join(matches, "_key", "inner")
        .select("worker_id", "report_rows", "ready_rows")
        .checkpoint()
    )
    credited = credit_managers(workers, per_record, ["report_rows", "ready_rows"])
    return credited.filter(F.col("report_rows") > 0).withColumnRenamed("worker_id", "manager_worker_id")
