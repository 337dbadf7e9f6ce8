"""The prerequisite graph: closure, levels and root causes of blocked gates.

Edges run from a prerequisite to the task it gates.  Graph walks are
level-synchronous: each round is one distributed join of the current frontier
with the edge list, new pairs are kept by an anti-join, and the frontier is
checkpointed so that lineage stays one round long.  Rounds are bounded by the
longest chain (or cycle) in the graph; nothing is collected except the
"frontier empty?" answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.medians import exact_medians
from panelkit.operators.runlog import STARTED_OR_FAILED
from panelkit.session import checkpoint_root


def edges(rules: DataFrame) -> DataFrame:
    """Distinct (task_id, up) edges: ``up`` must pass before ``task_id`` runs."""
    return (rules.filter(F.col("prereq_task_id").isNotNull())
            .select("task_id", F.col("prereq_task_id").alias("up")).distinct())


def _freeze(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def upstream_closure(rules: DataFrame) -> DataFrame:
    """Every direct and indirect prerequisite of each task with the shortest chain length."""
    e = _freeze(edges(rules))
    step = e.select(F.col("task_id").alias("mid"), F.col("up").alias("next_up"))
    frontier = _freeze(e.withColumn("min_depth", F.lit(1)))
    closure = frontier
    depth = 1
    while True:
        depth += 1
        nxt = (frontier.join(step, frontier.up == step.mid)
               .select("task_id", F.col("next_up").alias("up")).distinct()
               .join(closure.select("task_id", "up"), ["task_id", "up"], "left_anti")
               .withColumn("min_depth", F.lit(depth)))
        nxt = _freeze(nxt)
        if nxt.isEmpty():
            break
        closure = _freeze(closure.unionByName(nxt))
        frontier = nxt
    return closure.select("task_id", F.col("up").alias("upstream_task_id"),
                          F.col("min_depth").cast("int").alias("min_depth"))


def dependency_levels(rules: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Longest upstream chain of each task; null on or below a cycle."""
    e = _freeze(edges(rules))
    closure = closure if closure is not None else upstream_closure(rules)
    # every task named by a rule, including one whose only rules name no prerequisite
    nodes = (rules.filter(F.col("task_id").isNotNull()).select("task_id")
             .union(e.select(F.col("up").alias("task_id"))).distinct())
    cyclic = closure.filter(F.col("task_id") == F.col("upstream_task_id")).select("task_id").distinct()
    below = (closure.join(cyclic.withColumnRenamed("task_id", "upstream_task_id"), "upstream_task_id")
             .select("task_id"))
    tainted = _freeze(cyclic.union(below).distinct().withColumn("tainted", F.lit(True)))
    clean = nodes.join(tainted, "task_id", "left_anti")
    clean_edges = _freeze(e.join(tainted, "task_id", "left_anti"))
    level = _freeze(clean.withColumn("level", F.lit(0)))
    while True:
        relaxed = (clean_edges.join(level.withColumnRenamed("task_id", "up").withColumnRenamed("level", "ul"), "up")
                   .groupBy("task_id").agg((F.max("ul") + 1).alias("cand")))
        new = (level.join(relaxed, "task_id", "left")
               .select("task_id", F.greatest("level", F.coalesce("cand", F.lit(0))).alias("level")))
        changed = new.join(level.withColumnRenamed("level", "old"), "task_id").filter(F.col("level") != F.col("old"))
        new = _freeze(new)
        if changed.isEmpty():
            break
        level = new
    in_cycle = cyclic.withColumn("in_cycle", F.lit(True))
    return (nodes.join(level, "task_id", "left").join(in_cycle, "task_id", "left")
            .select("task_id", F.col("level").cast("int").alias("level"),
                    F.coalesce("in_cycle", F.lit(False)).alias("in_cycle")))


def blocked_root_causes(calendar: DataFrame, checks: DataFrame) -> DataFrame:
    """Upstream tasks whose failure explains each failed gate, followed through failed gates.

    ``calendar`` is gate_pass_calendar, ``checks`` the per-rule day checks
    (rule_day_checks).  A chain stops at a prerequisite whose own gate did not
    fail (or that has no rules), or at one already on the chain.
    """
    failing = _freeze(checks.filter(F.col("passed") == F.lit(False))
                      .select(F.col("task_id").alias("x"), "ref_date", F.col("prereq_task_id").alias("p"))
                      .distinct())
    failed_gates = _freeze(calendar.filter(F.col("passed") == F.lit(False)).select("task_id", "ref_date"))
    blocked = failed_gates.select(F.col("task_id").alias("p"), "ref_date", F.lit(True).alias("p_blocked"))
    frontier = _freeze(failed_gates.select("task_id", "ref_date", F.col("task_id").alias("x"),
                                           F.array("task_id").alias("path"), F.lit(0).alias("depth")))
    roots = None
    while True:
        step = (frontier.join(failing, ["x", "ref_date"])
                .join(blocked, ["p", "ref_date"], "left")
                .withColumn("depth", F.col("depth") + 1)
                .withColumn("seen", F.array_contains("path", F.col("p"))))
        found = step.filter(F.col("seen") | F.col("p_blocked").isNull()).select(
            "task_id", "ref_date", F.col("p").alias("root_task_id"), "depth")
        found = _freeze(found)
        roots = found if roots is None else _freeze(roots.unionByName(found))
        frontier = _freeze(step.filter(~F.col("seen") & F.col("p_blocked").isNotNull())
                           .select("task_id", "ref_date", F.col("p").alias("x"),
                                   F.concat("path", F.array("p")).alias("path"), "depth").distinct())
        if frontier.isEmpty():
            break
    return (roots.groupBy("task_id", "ref_date", "root_task_id")
            .agg(F.min("depth").cast("int").alias("depth")))


def batch_critical_path(rules: DataFrame, durations: DataFrame) -> DataFrame:
    """When each task of a full batch starts and finishes if it waits for all its prerequisites.

    ``durations`` is run_durations; a task takes the median of its successful
    runs (0 without one, or if clocks make it negative).  Tasks are placed in
    dependency order, one join per level, and each keeps the prerequisite that
    finishes last (of equals the smaller id): followed upwards, this is the
    critical path.  Tasks in or below a cycle never get to start.
    """
    typical = exact_medians(durations.filter(F.col("status_flag").isin(1, 3)), "log_task_id", "duration_seconds")
    tasks = _freeze(dependency_levels(rules).join(typical.withColumnRenamed("log_task_id", "task_id"), "task_id", "left")
                    .select("task_id", "level", F.greatest(F.coalesce("median", F.lit(0.0)), F.lit(0.0)).alias("typical_seconds")))
    waits = _freeze(edges(rules).join(tasks.filter("level > 0"), "task_id"))
    placed = tasks.filter("level = 0").select(
        "task_id", "typical_seconds", F.lit(0.0).alias("start_seconds"), F.col("typical_seconds").alias("finish_seconds"),
        F.lit(None).cast("bigint").alias("waits_for"))
    deepest = tasks.agg(F.max("level")).first()[0] or 0
    for level in range(1, deepest + 1):
        done = placed.select(F.col("task_id").alias("up"), "finish_seconds")
        last = F.max(F.struct("finish_seconds", (-F.col("up")).alias("rank"))).alias("last")
        ready = waits.filter(F.col("level") == level).join(done, "up").groupBy("task_id", "typical_seconds").agg(last)
        start = F.col("last.finish_seconds")
        placed = _freeze(placed.unionByName(ready.select(
            "task_id", "typical_seconds", start.alias("start_seconds"), (start + F.col("typical_seconds")).alias("finish_seconds"),
            (-F.col("last.rank")).alias("waits_for"))))
    return tasks.join(placed.drop("typical_seconds"), "task_id", "left").select(
        "task_id", "typical_seconds", "start_seconds", "finish_seconds", "waits_for")


def rerun_plan(rules: DataFrame, latest: DataFrame) -> DataFrame:
    """Per day, the tasks that failed and all tasks downstream of them, with the wave in which to run each again.

    ``latest`` is latest_task_status. Tasks that are upstream of each other run in one wave; a task's wave is the
    length of the longest chain of such groups that leads to it within the day's plan. One join per wave
    moves all days on at once, and only the groups that still have a longer chain stay in it.
    """
    closure = _freeze(upstream_closure(rules).select("task_id", F.col("upstream_task_id").alias("up")))
    failed = _freeze(latest.filter(F.col("status_flag") == STARTED_OR_FAILED).select(F.col("run_date").alias("ref_date"), "log_task_id"))
    own = failed.select("ref_date", F.col("log_task_id").alias("task_id"), F.lit(None).cast("bigint").alias("up"), F.lit(True).alias("failed"))
    caused = failed.join(closure, failed.log_task_id == closure.up).select("ref_date", "task_id", "up", F.lit(False).alias("failed"))
    plan = own.unionByName(caused).groupBy("ref_date", "task_id").agg(
        F.bool_or("failed").alias("failed"), F.count_if(F.col("up") != F.col("task_id")).alias("n_failed_upstream"))
    mutual = closure.join(closure.select(F.col("task_id").alias("up"), F.col("up").alias("task_id")), ["task_id", "up"])
    group = mutual.groupBy("task_id").agg(F.least("task_id", F.min("up")).alias("group"))
    plan = _freeze(plan.join(group, "task_id", "left").withColumn("group", F.coalesce("group", "task_id")))
    of_up = group.select(F.col("task_id").alias("up"), F.col("group").alias("up_group"))
    steps = _freeze(edges(rules).join(group, "task_id", "left").join(of_up, "up", "left")
                    .select(F.coalesce("up_group", "up").alias("from"), F.coalesce("group", "task_id").alias("to")).filter("from != to").distinct())
    reached = plan.select("ref_date", "group").distinct().withColumn("wave", F.lit(0))
    waves, wave = reached, 0
    while True:
        wave += 1
        # whatever is downstream of a planned task is planned too
        reached = _freeze(reached.join(steps, F.col("group") == F.col("from")).select("ref_date", F.col("to").alias("group")).distinct()
                          .withColumn("wave", F.lit(wave)))
        if reached.isEmpty():
            break
        waves = waves.unionByName(reached)
    return (plan.join(waves.groupBy("ref_date", "group").agg(F.max("wave").cast("int").alias("wave")), ["ref_date", "group"])
            .select("ref_date", "task_id", "failed", "n_failed_upstream", "wave"))
