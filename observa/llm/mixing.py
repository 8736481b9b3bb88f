"""Mixing sources to target weights by temperature, dealt out in a budgeted order.

A source's share of all tokens is raised to an exponent and normalised. The exponent is the largest
in [0, 1] at which the weights reach the target entropy and no source repeats more often than
allowed. Budgets are filled by whole passes over a source's documents plus a last part pass; each
pass is a new pseudo-random permutation of blocks of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from observa.sources.tables import read_table

BLOCKS = 4096


def whole_budget(tokens: dict, weights: dict, budget: float) -> float:
    """``budget``, or as much more as it takes to hold every source whole at its weight."""
    return max([budget, *[n / weights[s] for s, n in tokens.items() if n > 0]])


def temperature_weights(tokens: dict, budget: float, min_entropy: float, max_repeats: float, keep_all: bool = False) -> dict:
    """Weight per source. ``min_entropy`` is a share of the highest possible entropy.

    The repetition limit comes first: flatter weights repeat small sources more often. With one
    source its weight is 1; sources without tokens weigh 0. With ``keep_all`` the repeats are those of
    the budget that holds every source whole.
    """
    filled = {s: n for s, n in tokens.items() if n > 0}
    total = sum(filled.values())

    def weights(power: float) -> dict:
        raised = {s: (n / total) ** power for s, n in filled.items()}
        return {s: r / sum(raised.values()) for s, r in raised.items()}

    def bisect(fits) -> float:
        """The smallest exponent that fits, where 1 does and larger ones do too."""
        low, high = 0.0, 1.0
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if fits(weights(middle)) else (middle, high)
        return high

    def flat_enough(w: dict) -> bool:
        return -sum(x * math.log(x) for x in w.values() if x) >= min_entropy * math.log(len(w))

    def few_repeats(w: dict) -> bool:
        spent = whole_budget(filled, w, budget) if keep_all else budget
        return all(w[s] * spent <= max_repeats * filled[s] * (1 + 1e-9) for s in w)

    if not filled:
        return dict.fromkeys(tokens, 0.0)
    entropy_power = 1.0 if len(filled) < 2 or flat_enough(weights(1.0)) else bisect(lambda w: not flat_enough(w))
    power = max(entropy_power, bisect(few_repeats))
    return dict.fromkeys(tokens, 0.0) | weights(power)


def mix_sources(docs: DataFrame, tokens: Column | None = None, budget_share: float = 1.0, min_entropy: float = 0.9, max_repeats: float = 4.0, keep_all: bool = False) -> DataFrame:
    """Rows of ``docs`` as often as the mixture asks, with ``mix_pass`` and ``mix_order``.

    The budget is ``budget_share`` times all tokens (by default words). Null sources are one
    source. Sort by ``mix_order`` for the training order. A document is taken in a pass if its
    position in the pass's permutation lies within the source's budget: sums of token counts are
    kept per block, so no source has to be sorted in one task. The last block taken may exceed
    the budget by its own tokens. With ``keep_all`` the first pass over each source is always whole:
    the budget is raised until the source furthest above its weight fits in once, and the others are
    repeated up to theirs.
    """
    counted = docs.withColumns({
        "mix_tokens": (F.size(F.split(F.trim("text"), r"\s+")) if tokens is None else tokens).cast("long"),
        "mix_source": F.coalesce(F.col("source").cast("string"), F.lit("\x00null")),
        "mix_block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)),
    }).fillna({"mix_tokens": 0})
    blocks = counted.groupBy("mix_source", "mix_block").agg(F.sum("mix_tokens").alias("n")).collect()  # sources x BLOCKS rows at most
    sizes: dict = {}
    for row in blocks:
        sizes.setdefault(row.mix_source, {})[row.mix_block] = row.n
    totals = {s: sum(b.values()) for s, b in sizes.items()}
    budget = budget_share * sum(totals.values())
    weights = temperature_weights(totals, budget, min_entropy, max_repeats, keep_all)
    if keep_all:
        budget = whole_budget(totals, weights, budget)
    plan = []
    for source, found in sizes.items():
        left, turn = max(weights[source] * budget, totals[source] if keep_all else 0), 0
        passes = left / max(totals[source], 1)
        if keep_all and left <= 0.5:  # documents without tokens
            plan += [(source, block, 0, 0.0) for block in found]
        while left > 0.5:
            order = sorted(found, key=lambda b: hash((turn + 1) * 1_000_003 + b * 7_919) * 2_654_435_761 % (1 << 32))
            for place, block in enumerate(order):
                if left <= 0.5 and not (keep_all and turn == 0):
                    break
                plan.append((source, block, turn, (turn + (place + 0.5) / len(order)) / passes))
                left -= found[block]
            turn += 1
    chosen = docs.sparkSession.createDataFrame(plan, "mix_source string, mix_block long, mix_pass int, mix_order double")
    return counted.join(chosen, ["mix_source", "mix_block"]).drop("mix_source", "mix_block")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all sources' documents: which document, in which pass, where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix_tokens", "mix_pass", "mix_order")
