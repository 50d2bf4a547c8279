"""K-Means clustering of buyers' z-scored RFM vectors, and persona naming.

Centres are model parameters (k rows), so they travel as literals inside column expressions:
assigning a buyer to its nearest centre is a projection with no join and no shuffle.  Fitting
is Lloyd's algorithm expressed as one aggregation per round.  Several runs (restarts, or
different k) advance in lockstep: each buyer row is expanded to one row per run with
``inline`` and a single ``groupBy(run, cluster)`` combines partial sums on the map side, so a
round costs one pass over the buyers whatever the number of runs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schema as S
from salesmart.operators.features import Z_COLUMNS

Centre = tuple[float, ...]


def _z_cols() -> list[Column]:
    return [F.col(c) for c in Z_COLUMNS]


def squared_distance(point: list[Column], centre: Centre) -> Column:
    """Squared Euclidean distance between a row's vector and a literal centre."""
    terms = [(p - F.lit(float(c))) * (p - F.lit(float(c))) for p, c in zip(point, centre)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def nearest_centre(point: list[Column], centres: dict[int, Centre]) -> Column:
    """Struct ``(d2, cluster_id)`` of the nearest centre; an exact tie goes to the lower id."""
    candidates = [
        F.struct(squared_distance(point, centre).alias("d2"), F.lit(int(cid)).alias("cluster_id"))
        for cid, centre in sorted(centres.items())
    ]
    return F.array_min(F.array(*candidates))


def centres_from_frame(centres: DataFrame) -> dict[int, Centre]:
    """Collect a centres table (cluster_id, recency, frequency, monetary) as model literals."""
    rows = centres.collect()
    out = {int(r["cluster_id"]): tuple(float(r[f]) for f in S.FEATURES) for r in rows}
    if len(out) != len(rows):
        raise ValueError("cluster ids of the centres table repeat")
    return out


def assign_clusters(scaled: DataFrame, centres: dict[int, Centre]) -> DataFrame:
    """Every buyer with the nearest centre: ``cluster_id`` and ``distance``."""
    near = nearest_centre(_z_cols(), centres)
    return scaled.select(
        "*",
        near.getField("cluster_id").alias("cluster_id"),
        F.sqrt(near.getField("d2")).alias("distance"),
    )


def variance_explained(scaled: DataFrame, centres: dict[int, Centre]) -> DataFrame:
    """Within-cluster and total sums of squares of the buyers, and 1 - within / total."""
    near = nearest_centre(_z_cols(), centres)
    total = None
    for c in Z_COLUMNS:
        part = F.var_pop(c) * F.count(c)
        total = part if total is None else total + part
    stats = scaled.agg(F.sum(near.getField("d2")).alias("within_ss"), total.alias("total_ss"))
    return stats.select(
        "within_ss",
        "total_ss",
        F.when(F.col("total_ss") != 0, 1 - F.col("within_ss") / F.col("total_ss")).alias("variance_explained"),
    )


def cluster_profile(assigned: DataFrame) -> DataFrame:
    """Size and plain means of the unscaled features of each cluster with buyers."""
    return (
        assigned.groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("recency").cast("double")).alias("mean_recency"),
            F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
            F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
        )
    )


# --------------------------------------------------------------------------- personas

class PersonaError(ValueError):
    """The persona rule cannot name the clusters."""


def name_personas(profile: dict[int, tuple[float, float]]) -> dict[int, str]:
    """Persona of each cluster from its (mean_recency, mean_monetary).

    Highest mean spend is VIP Champions and highest mean recency (most dormant) is
    At Risk / Hibernating; of the other two the higher spender is Loyal Customers and the other
    New Customers.  Every tie goes to the higher cluster id.  Needs exactly four clusters and
    fails when the top spender is also the most dormant.
    """
    if len(profile) != 4:
        raise PersonaError(f"the persona rule needs exactly four clusters, got {len(profile)}")
    by_spend = sorted(profile, key=lambda c: (profile[c][1], c), reverse=True)
    by_dormancy = sorted(profile, key=lambda c: (profile[c][0], c), reverse=True)
    vip, at_risk = by_spend[0], by_dormancy[0]
    if vip == at_risk:
        raise PersonaError(
            f"cluster {vip} has both the highest spend and the highest recency; personas would collide"
        )
    loyal, new = [c for c in by_spend if c not in (vip, at_risk)]
    return {vip: S.VIP, loyal: S.LOYAL, new: S.NEW, at_risk: S.AT_RISK}


def persona_map_from_profile(profile: DataFrame) -> dict[int, str]:
    """Collect a cluster profile (k rows) and name its clusters."""
    rows = profile.select("cluster_id", "mean_recency", "mean_monetary").collect()
    return name_personas({int(r[0]): (float(r[1]), float(r[2])) for r in rows})


def persona_frame(spark, personas: dict[int, str]) -> DataFrame:
    """Persona map as a DataFrame (cluster_id, segment)."""
    return spark.createDataFrame(sorted(personas.items()), "cluster_id int, segment string")


def persona_of(cluster_id: Column, personas: dict[int, str]) -> Column:
    """Persona of a cluster id through a literal map; fails for a cluster without one."""
    pairs = []
    for cid, name in sorted(personas.items()):
        pairs += [F.lit(int(cid)), F.lit(name)]
    name = F.element_at(F.create_map(*pairs), cluster_id)
    return F.when(name.isNull(), F.raise_error(
        F.concat(F.lit("no persona for cluster "), cluster_id.cast("string"))
    )).otherwise(name)


def label_customers(assigned: DataFrame, personas: dict[int, str]) -> DataFrame:
    """Every buyer of a known cluster with its persona, ``segment``."""
    return assigned.withColumn("segment", persona_of(F.col("cluster_id"), personas))


# --------------------------------------------------------------------------- fitting

@dataclass
class Run:
    """One K-Means run: current centres, the round count and the state of convergence."""

    centres: dict[int, Centre]
    previous: dict[int, Centre] | None = None
    rounds: int = 0
    converged: bool = False
    members: dict[int, int] = field(default_factory=dict)
    cost: float = math.inf


PARTIAL_SCHEMA = "run int, cluster_id int, members double, s0 double, s1 double, s2 double, d2 double, changed double"


def _round_partials(plan: list[tuple[int, list[int], list, list | None]]):
    """Per-partition partial sums of one Lloyd round for several runs, as a ``mapInPandas``
    function.  ``plan`` holds (run, cluster ids, centres, previous centres or None).

    Built as a closure over numpy and pandas only, so executors run it without this package.
    """
    import numpy as np
    import pandas as pd

    prepared = []
    for run, ids, centres, previous in plan:
        prev = None if previous is None else np.asarray(previous, dtype=float)
        prepared.append((run, np.asarray(ids), np.asarray(centres, dtype=float), prev))

    def nearest(points, centres):
        # One axis at a time over whole columns, which is several times faster than one product of all.
        d2 = sum((points[:, axis][None, :] - centres[:, axis][:, None]) ** 2 for axis in range(3))
        return d2.argmin(axis=0), d2

    def partials(batches):
        acc = {run: np.zeros((len(ids), 6)) for run, ids, _, _ in prepared}
        for batch in batches:
            points = np.asfortranarray(batch.to_numpy(dtype=float))
            if len(points) == 0:
                continue
            for run, ids, centres, prev in prepared:
                slot, d2 = nearest(points, centres)
                changed = np.ones(len(points)) if prev is None else (nearest(points, prev)[0] != slot)
                table, k = acc[run], len(ids)
                table[:, 0] += np.bincount(slot, minlength=k)
                for axis in range(3):
                    table[:, 1 + axis] += np.bincount(slot, weights=points[:, axis], minlength=k)
                table[:, 4] += np.bincount(slot, weights=d2[slot, np.arange(len(points))], minlength=k)
                table[:, 5] += np.bincount(slot, weights=changed.astype(float), minlength=k)
        frames = []
        for run, ids, _, _ in prepared:
            table = acc[run]
            frames.append(pd.DataFrame({
                "run": np.full(len(ids), run, dtype="int32"), "cluster_id": ids.astype("int32"),
                "members": table[:, 0], "s0": table[:, 1], "s1": table[:, 2], "s2": table[:, 3],
                "d2": table[:, 4], "changed": table[:, 5],
            }))
        yield pd.concat(frames, ignore_index=True)

    return partials


def _round_rows(scaled: DataFrame, runs: list[Run], which: list[int], compare: bool = False) -> dict[int, list]:
    """One Lloyd round for the runs numbered in ``which``: for each run, a row per cluster with its members,
    coordinate sums, summed squared distance and, with ``compare``, changed assignments against the run's
    previous centres (without, every assignment counts as changed).

    Each partition computes its partial sums with numpy; a small aggregation adds them up.
    """
    plan = []
    for idx in which:
        run = runs[idx]
        ids = sorted(run.centres)
        previous = [run.previous[c] for c in ids] if compare else None
        plan.append((idx, ids, [run.centres[c] for c in ids], previous))
    points = scaled.select(*Z_COLUMNS)
    partial = points.mapInPandas(_round_partials(plan), PARTIAL_SCHEMA)
    names = ("members", "s0", "s1", "s2", "d2", "changed")
    grouped: dict[int, list] = {idx: [] for idx in which}
    for row in partial.groupBy("run", "cluster_id").agg(*[F.sum(c).alias(c) for c in names]).collect():
        grouped[row["run"]].append(row)
    return grouped


def _sizes(rows: list) -> dict[int, int]:
    return {r["cluster_id"]: int(round(r["members"])) for r in rows}


def lloyd(scaled: DataFrame, runs: list[Run], max_rounds: int | None = None) -> list[Run]:
    """Advance every run until no assignment changes, in lockstep.

    With ``max_rounds``, a run that has not settled by then is an error, never a result.

    A round assigns each buyer to the nearest centre (an exact tie goes to the lower cluster id)
    and moves each centre to the mean of its buyers; a centre left without buyers stays where it
    is.  ``rounds`` counts assignment rounds, the last one being the round that changed nothing.
    Each run's ``cost`` is the within-cluster sum of squares of its final assignment.
    """
    while not all(r.converged for r in runs):
        if max_rounds is not None and max(r.rounds for r in runs) >= max_rounds:
            raise RuntimeError(f"clusters still change after {max_rounds} rounds")
        active = [idx for idx, run in enumerate(runs) if not run.converged]
        grouped = _round_rows(scaled, runs, active)
        # A cluster of another size has other members, so buyers are compared one by one only when all sizes stayed.
        unsure = [idx for idx in active if runs[idx].previous is not None and _sizes(grouped[idx]) == runs[idx].members]
        if unsure:
            grouped |= _round_rows(scaled, runs, unsure, compare=True)
        for idx, run in enumerate(runs):
            if run.converged:
                continue
            mine = grouped[idx]
            run.rounds += 1
            changed = sum(r["changed"] for r in mine)
            run.cost = float(sum(r["d2"] for r in mine))
            run.members = {cid: 0 for cid in run.centres}
            updated = dict(run.centres)
            for r in mine:
                count = int(round(r["members"]))
                run.members[r["cluster_id"]] = count
                if count:
                    updated[r["cluster_id"]] = (r["s0"] / count, r["s1"] / count, r["s2"] / count)
            if run.previous is not None and changed == 0:
                run.converged = True
            run.previous = run.centres
            run.centres = updated
    return runs


SEED_SCHEMA = "run int, race double, c0 double, c1 double, c2 double"


def _seeding_draws(plan: list[tuple[int, list | None]], seed: int, step: int):
    """Per-partition candidates of one k-means++ step, as a ``mapInPandas`` function.

    For each run the partition proposes the buyer with the smallest exponential race key
    ``-ln(u) / weight``, weight being the squared distance to the run's chosen centres (1 for
    the first centre); the smallest key overall is a draw proportional to the weights.
    """
    import numpy as np
    import pandas as pd

    prepared = [(run, None if chosen is None else np.asarray(chosen, dtype=float)) for run, chosen in plan]

    def draws(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, step, part])
        best = {run: (np.inf, None) for run, _ in prepared}
        for batch in batches:
            points = batch.to_numpy(dtype=float)
            if len(points) == 0:
                continue
            for run, chosen in prepared:
                if chosen is None:
                    weight = np.ones(len(points))
                else:
                    weight = ((points[:, None, :] - chosen[None, :, :]) ** 2).sum(axis=2).min(axis=1)
                u = rng.random(len(points))
                with np.errstate(divide="ignore"):
                    race = np.where(weight > 0, -np.log1p(-u) / weight, np.inf)
                i = int(np.argmin(race))
                if race[i] < best[run][0]:
                    best[run] = (float(race[i]), points[i])
        rows = [(run, key, *point) for run, (key, point) in best.items() if point is not None]
        yield pd.DataFrame(rows, columns=["run", "race", "c0", "c1", "c2"]).astype({"run": "int32"})

    return draws


def kmeans_plus_plus(scaled: DataFrame, k_per_run: list[int], seed: int) -> list[dict[int, Centre]]:
    """k-means++ seeding for several runs at once; one pass over the buyers per seeding step.

    Partitions propose candidates with exponential races (a weighted draw that combines by
    taking the minimum), and a ``min_by`` aggregation keeps the winner of every run.
    """
    chosen: list[dict[int, Centre]] = [dict() for _ in k_per_run]
    points = scaled.select(*Z_COLUMNS)
    for step in range(max(k_per_run)):
        plan = [
            (idx, [chosen[idx][c] for c in sorted(chosen[idx])] if chosen[idx] else None)
            for idx, k in enumerate(k_per_run) if step < k
        ]
        proposals = points.mapInPandas(_seeding_draws(plan, seed, step), SEED_SCHEMA)
        winners = proposals.where(F.col("race") < F.lit(math.inf)).groupBy("run").agg(
            F.min_by(F.struct("c0", "c1", "c2"), "race").alias("p")
        ).collect()
        found = {r["run"]: tuple(float(v) for v in r["p"]) for r in winners}
        for idx, _ in plan:
            if idx not in found:
                raise ValueError("too few distinct buyers to seed the clustering")
            chosen[idx][step] = found[idx]
    return chosen


@dataclass
class Fit:
    """A fitted clustering: centres, sizes, cost and the round count of the kept run."""

    centres: dict[int, Centre]
    members: dict[int, int]
    cost: float
    rounds: int


def fit_kmeans(
    scaled: DataFrame,
    ks: list[int],
    restarts: int = 10,
    seed: int = 42,
    max_rounds: int | None = None,
) -> dict[int, Fit]:
    """Best of ``restarts`` k-means++ runs for every k in ``ks``: the lowest within-cluster sum
    of squares among runs that leave no cluster empty.  ``scaled`` should be persisted."""
    buyers = scaled.count()
    if buyers < max(ks):
        raise ValueError(f"{buyers} buyers cannot form {max(ks)} clusters")
    plan = [k for k in ks for _ in range(restarts)]
    seeds = kmeans_plus_plus(scaled, plan, seed)
    runs = lloyd(scaled, [Run(centres=c) for c in seeds], max_rounds)
    best: dict[int, Fit] = {}
    for k, run in zip(plan, runs):
        if any(m == 0 for m in run.members.values()):
            continue
        if k not in best or run.cost < best[k].cost:
            best[k] = Fit(run.centres, run.members, run.cost, run.rounds)
    missing = [k for k in ks if k not in best]
    if missing:
        raise ValueError(f"every run for k={missing} left a cluster empty")
    return best


def renumber_by_spend(fit: Fit) -> Fit:
    """Number clusters by ascending monetary centre, so ids are stable across runs."""
    order = sorted(fit.centres, key=lambda c: (fit.centres[c][2], fit.centres[c]))
    mapping = {old: new for new, old in enumerate(order)}
    return Fit(
        {mapping[c]: v for c, v in fit.centres.items()},
        {mapping[c]: v for c, v in fit.members.items()},
        fit.cost,
        fit.rounds,
    )


def refine_centres(scaled: DataFrame, centres: dict[int, Centre], max_rounds: int | None = None) -> Run:
    """Lloyd's algorithm from given centres until no assignment changes."""
    return lloyd(scaled, [Run(centres=dict(centres))], max_rounds)[0]


def fit_frame(spark, fit: Fit) -> DataFrame:
    """A fit as rows: cluster_id, centre coordinates, members and the total cost."""
    rows = [
        (int(cid), *map(float, fit.centres[cid]), int(fit.members[cid]), float(fit.cost))
        for cid in sorted(fit.centres)
    ]
    return spark.createDataFrame(
        rows,
        "cluster_id int, recency double, frequency double, monetary double, members bigint, cost double",
    )
