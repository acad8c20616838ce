"""Search spaces: validation and seeded random draws of model settings."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRACTION_SETTINGS = ("subsample", "colsample_bytree")
UNSUPPORTED_SETTINGS = ("min_samples_split",)
KINDS = ("randint", "uniform", "choice")


def validate_search_space(space: DataFrame, catalog: DataFrame) -> DataFrame:
    """(Model, Param, reason) for every entry that cannot be searched; valid entries give no row.

    Reasons: unknown_model, unknown_kind, bad_range, no_choices,
    fraction_out_of_range, unsupported.  The catalog is a handful of rows, so it is
    broadcast for the membership test.
    """
    known = F.broadcast(catalog.select(F.col("Model").alias("_known")).distinct())
    s = space.join(known, space["Model"] == known["_known"], "left")
    low, high, kind = F.col("Low"), F.col("High"), F.col("Kind")
    ranged = kind.isin("randint", "uniform")
    whole = (low == F.floor(low)) & (high == F.floor(high))
    bad_range = ranged & (low.isNull() | high.isNull() | ~(low < high)
                          | ((kind == "randint") & ~F.coalesce(whole, F.lit(False))))
    no_choices = (kind == "choice") & (F.col("Choices").isNull() | (F.size("Choices") == 0))
    out_of_range = (F.col("Param").isin(*FRACTION_SETTINGS)
                    & ((low.isNotNull() & ((low <= 0) | (low > 1))) | (high.isNotNull() & ((high <= 0) | (high > 1)))))
    reasons = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_model")),
        F.when(~kind.isin(*KINDS), F.lit("unknown_kind")),
        F.when(bad_range, F.lit("bad_range")),
        F.when(no_choices, F.lit("no_choices")),
        F.when(out_of_range, F.lit("fraction_out_of_range")),
        F.when(F.col("Param").isin(*UNSUPPORTED_SETTINGS), F.lit("unsupported")))
    return (s.select("Model", "Param", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


class InvalidSearchSpace(ValueError):
    """A model's search space has entries that cannot be searched."""


def draw_trials(entries: list[dict], trials: int, seed: int) -> list[dict]:
    """`trials` settings dicts, each setting drawn afresh from its range.

    randint: a whole number from Low up to but excluding High; uniform: a real in
    [Low, High); choice: one of Choices with equal chance.  Values of numeric
    choices are kept as numbers.
    """
    rng = random.Random(seed)
    ordered = sorted(entries, key=lambda e: e["Param"])
    out = []
    for _ in range(trials):
        drawn = {}
        for e in ordered:
            if e["Kind"] == "randint":
                drawn[e["Param"]] = rng.randrange(int(e["Low"]), int(e["High"]))
            elif e["Kind"] == "uniform":
                drawn[e["Param"]] = rng.uniform(float(e["Low"]), float(e["High"]))
            else:
                choice = rng.choice(list(e["Choices"]))
                drawn[e["Param"]] = _number_or_text(choice)
        out.append(drawn)
    return out


def _number_or_text(v: str):
    try:
        f = float(v)
    except (TypeError, ValueError):
        return v
    return int(f) if math.isfinite(f) and f == int(f) else f


def settings_json(settings: dict) -> str:
    return json.dumps(settings, sort_keys=True)
