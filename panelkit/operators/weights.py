"""Weights that give a panel's present participants the make-up the panel had when it was first seen.

Weights are raked: they are scaled to the wanted totals of one trait, then of the other, again and again.
Participants with the same traits always weigh the same, so raking runs over combinations of traits with their
head counts, not over people.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = ["time_zone", "tags"]
ROUNDS = 50


def rake(cells: pd.DataFrame, traits: list[str] = TRAITS, rounds: int = ROUNDS) -> np.ndarray:
    """A weight for each combination of traits, from its head counts ``n_base`` and ``n_present``."""
    present = cells["n_present"].to_numpy(float)
    share = cells["n_base"].to_numpy(float) * (present.sum() / cells["n_base"].sum())
    margins = []
    for trait in traits:
        codes = pd.factorize(cells[trait], use_na_sentinel=False)[0]
        margins.append((codes, np.bincount(codes, share)))
    weights = np.ones(len(cells))
    for _ in range(rounds):
        for codes, target in margins:
            now = np.bincount(codes, weights * present)
            weights *= np.divide(target, now, out=np.ones(len(now)), where=now > 0)[codes]
    total = (weights * present).sum()
    return weights * (present.sum() / total) if total > 0 else np.ones(len(cells))


def panel_weights(snap: DataFrame) -> DataFrame:
    """(panel_id, id, weight) of everyone on a panel's last import date; the weights of a panel sum to their number.

    The panel's first import date sets the wanted make-up. Values found on only one of the two dates count as
    null, and null is a value like any other. Of an id listed twice on a date, the later position counts.
    """
    snap = snap.where("id IS NOT NULL")
    dates = snap.groupBy("panel_id").agg(F.min("import_date").alias("base"), F.max("import_date").alias("present"))
    people = (snap.join(dates, "panel_id").where("import_date IN (base, present)")
              .groupBy("panel_id", "import_date", "id")
              .agg(F.max_by(F.struct(*TRAITS), "position").alias("traits"), F.first("base").alias("base"), F.first("present").alias("present"))
              .select("panel_id", "id", "traits.*", (F.col("import_date") == F.col("base")).alias("in_base"),
                      (F.col("import_date") == F.col("present")).alias("in_present")))
    for trait in TRAITS:
        lasting = (people.groupBy("panel_id", trait).agg(F.bool_or("in_base").alias("b"), F.bool_or("in_present").alias("p"))
                   .where("b AND p").select("panel_id", trait, F.col(trait).alias("kept")))
        people = people.join(lasting, ["panel_id", trait], "left").drop(trait).withColumnRenamed("kept", trait)
    cells = people.groupBy("panel_id", *TRAITS).agg(F.count_if("in_base").alias("n_base"), F.count_if("in_present").alias("n_present"))

    def weigh(cells: pd.DataFrame) -> pd.DataFrame:
        return cells[["panel_id", *TRAITS]].assign(weight=rake(cells))

    weights = cells.groupBy("panel_id").applyInPandas(weigh, "panel_id long, time_zone string, tags string, weight double")
    same = [people["panel_id"] == weights["panel_id"], *[people[t].eqNullSafe(weights[t]) for t in TRAITS]]
    return people.where("in_present").join(weights, same).select(people["panel_id"], "id", "weight")
