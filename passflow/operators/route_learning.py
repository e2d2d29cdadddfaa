"""Which routes passengers take, learnt from how long their journeys last.

A journey's time is the running time of the route taken, plus time for access, plus noise.
So each journey says how likely each route of its pair was, and all journeys together say
how the passengers of a pair divide (expectation-maximisation). The logit shares of the
cost model count like ten journeys, so pairs with few journeys keep them nearly.

Access time and spread are two numbers for the whole network. Given those, each pair is
settled on its own: a task takes a block of pairs and works until their shares stand still.
Then the two numbers are computed anew, until they stand still too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.joins import broadcast_if_small, shuffled
from passflow.operators.routes import route_shares
from passflow.params import DEFAULT, FlowParams
from passflow.session import cut_lineage

PRIOR = 10              #: journeys that the logit shares count for
LEAST_SPREAD = 60.0
LONGEST = 14_400        #: seconds; longer stays are no plain journeys
PAIRS_PER_TASK = 2000
_STILL = 4e-5           #: shares that move less in a round stand still


class SharesNotSettled(RuntimeError):
    """Shares and times didn't come to rest within the allowed rounds."""


def journey_times(trips: DataFrame, crosswalk: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Number of recorded journeys per network station pair and duration in seconds."""
    seconds = F.unix_seconds("out_station_time") - F.unix_seconds("in_station_time")
    counts = (trips.where(~F.col("inferred")).withColumn("seconds", seconds).where(F.col("seconds") <= LONGEST)
              .groupBy("in_station_id", "out_station_id", "seconds").agg(F.count(F.lit(1)).alias("n")))
    ids = broadcast_if_small(crosswalk.select("afc_id", "station_id"), params.max_network_rows)
    for gate, end in (("in_station_id", "origin"), ("out_station_id", "destination")):
        counts = counts.join(ids.select(F.col("afc_id").alias(gate), F.col("station_id").alias(end)), gate)
    return counts.groupBy("origin", "destination", "seconds").agg(F.sum("n").alias("n"))


def settled_shares(pairs: pd.DataFrame, access: float, spread: float) -> tuple[pd.DataFrame, np.ndarray]:
    """Shares of the routes of ``pairs`` that agree with their journeys, and the sums for access time and spread.

    A row is a pair: lists ``rank``, ``duration`` and ``logit`` of its routes, ``seconds`` and ``n`` of its journeys.
    """
    width = int(pairs["rank"].map(len).max())
    table = lambda c, empty: np.array([list(v) + [empty] * (width - len(v)) for v in pairs[c]], float)
    duration, logit = table("duration", 0), table("logit", 0)
    pair = np.repeat(np.arange(len(pairs)), pairs["seconds"].map(len))
    seconds, n = (np.concatenate(pairs[c].to_numpy()).astype(float)[:, None] for c in ("seconds", "n"))
    late = seconds - duration[pair]
    fit = np.where(logit[pair] > 0, -0.5 * ((late - access) / spread) ** 2, -np.inf)
    fit = np.exp(fit - fit.max(axis=1, keepdims=True))
    journeys = np.bincount(pair, n[:, 0], len(pairs))[:, None]

    def likely(share: np.ndarray, rows: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Journeys ``rows`` of the pairs ``of`` dealt over their routes."""
        dealt = share[of] * fit[rows]
        return dealt * (n[rows] / np.maximum(dealt.sum(axis=1, keepdims=True), 1e-300))

    final, moving = logit.copy(), np.arange(len(pairs))
    share, rows, of = logit, np.arange(len(pair)), pair
    farthest = np.full((len(pairs), 1), 1e6)
    while True:
        def renewed(share: np.ndarray) -> np.ndarray:
            dealt = likely(share, rows, of)
            taken = np.stack([np.bincount(of, dealt[:, k], len(moving)) for k in range(width)], axis=1)
            return (PRIOR * logit[moving] + taken) / (PRIOR + journeys[moving])

        once = renewed(share)
        move = once - share
        still = np.abs(move).max(axis=1) < _STILL
        final[moving[still]] = share[still]
        if still.all():
            break
        # Only pairs that still move go on.
        moving, share, once, move, farthest = moving[~still], share[~still], once[~still], move[~still], farthest[~still]
        place = np.cumsum(~still) - 1
        rows, of = rows[~still[of]], place[of[~still[of]]]
        twice = renewed(once)
        # Moves shrink slowly and evenly, so go at once where they lead. A pair whose shares move more there goes less far from then on, in the end step by step.
        bend = twice - once - move
        reach = np.linalg.norm(move, axis=1) / np.maximum(np.linalg.norm(bend, axis=1), 1e-300)
        reach = np.clip(reach[:, None], 1, farthest)
        least = PRIOR * logit[moving] / (PRIOR + journeys[moving])
        far = np.maximum(share + 2 * reach * move + reach ** 2 * bend, least)
        far /= far.sum(axis=1, keepdims=True)
        after = renewed(far)
        worse = (np.abs(after - far).max(axis=1) > np.abs(move).max(axis=1))[:, None]
        share = np.where(worse, twice, after)
        farthest = np.where(worse, np.maximum(1, reach / 4), farthest)
    taken = likely(final, np.arange(len(pair)), pair)
    rows = pairs[["origin", "destination", "rank"]].assign(share=[s[:len(r)] for s, r in zip(final, pairs["rank"])])
    return rows, np.array([taken.sum(), (taken * late).sum(), (taken * late ** 2).sum()])


def learned_route_shares(routes: DataFrame, legs: DataFrame, journeys: DataFrame, params: FlowParams = DEFAULT, max_rounds: int = 60) -> DataFrame:
    """Learnt share of every corrected route beside its logit share.

    ``journeys`` comes from ``journey_times``. Computing everything anew from the result moves
    no share by 0.0001 and neither time by a second; ``SharesNotSettled`` is raised if that isn't
    reached. Without journeys the logit shares stand and both times are null. The result can
    take the place of the logit shares in ``passflow.operators.assignment.assign_demand``.
    """
    keys = ["origin", "destination"]
    logit = route_shares(routes, params).select(*keys, "route_rank", F.col("share").alias("logit_share"))
    lasting = legs.groupBy(*keys, "route_rank").agg(F.sum("duration_seconds").alias("duration"))
    listed = lambda names: F.sort_array(F.collect_list(F.struct(*names)))
    # A pair has at most k routes and one row per second of duration, so its lists are bounded.
    known = logit.join(lasting, [*keys, "route_rank"]).groupBy(*keys).agg(listed(["route_rank", "duration", "logit_share"]).alias("r"))
    seen = journeys.groupBy(*keys).agg(listed(["seconds", "n"]).alias("j"))
    pairs = seen.join(shuffled(known), keys).select(
        *keys, F.col("r.route_rank").alias("rank"), "r.duration", F.col("r.logit_share").alias("logit"), "j.seconds", "j.n")
    pairs = cut_lineage(pairs.withColumn("total", F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)))
    n = pairs.count()
    if not n:
        return logit.select(*keys, "route_rank", F.lit(0).cast("long").alias("journeys"), "logit_share", F.col("logit_share").alias("share"),
                            *[F.lit(None).cast("double").alias(c) for c in ("access_seconds", "spread_seconds")])
    # Dealt out once; each round works where the pairs are.
    blocks = cut_lineage(pairs.repartition(-(-n // PAIRS_PER_TASK), *keys))

    def times(access: float, spread: float) -> np.ndarray:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block in batches:
                yield pd.DataFrame([settled_shares(block, access, spread)[1]], columns=["w", "x", "xx"])
        w, x, xx = blocks.mapInPandas(sums, "w double, x double, xx double").agg(F.sum("w"), F.sum("x"), F.sum("xx")).first()
        return np.array([x / w, max(LEAST_SPREAD, np.sqrt(max(0.0, xx / w - (x / w) ** 2)))])

    now, step = np.array(times(0.0, float(LONGEST))), None
    for turn in range(max_rounds):
        move = times(*now) - now
        if np.abs(move).max() < 0.5:
            break
        if step is not None and turn % 3 == 2:
            # Moves shrink by a nearly constant factor: go where they would lead in the end.
            factor = np.clip(move / np.where(step == 0, 1, step), 0, 0.9)
            now, step = now + move / (1 - factor), None
        else:
            now, step = now + move, move
        now[1] = max(now[1], LEAST_SPREAD)
    else:
        raise SharesNotSettled(f"after {max_rounds} rounds access time and spread still move")
    access, spread = map(float, now)

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in batches:
            found = settled_shares(block, access, spread)[0].explode(["rank", "share"])
            yield found.rename(columns={"rank": "route_rank"}).astype({"route_rank": int, "share": float})

    learnt = blocks.mapInPandas(shares, "origin int, destination int, route_rank int, share double")
    counted = logit.join(pairs.select(*keys, F.col("total").alias("journeys")), keys, "left")
    return counted.join(learnt, [*keys, "route_rank"], "left").select(
        *keys, "route_rank", F.coalesce("journeys", F.lit(0)).alias("journeys"), "logit_share", F.coalesce("share", "logit_share").alias("share"),
        F.lit(access).alias("access_seconds"), F.lit(spread).alias("spread_seconds"))
