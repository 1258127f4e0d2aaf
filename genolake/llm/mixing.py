"""Sampling documents so that their tokens follow target shares.

Iterative proportional fitting: documents are first summed into cells, one for every
combination of the margins' values. The cells' token weights are then scaled to one
margin's target shares after the other until all margins hold together. A cell's ratio of
fitted to present tokens gives the probability with which its documents are drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genolake.llm.intermediate import saved
from genolake.operators.sizing import broadcast_if_small

# Passes over all margins between two checks of the fit.
PASSES_PER_CHECK = 3
# Bytes up to which the fitted cells are broadcast to the documents.
CELL_BROADCAST_BYTES = 64 << 20
# Draws are decided in steps of one in 2**52.
_STEPS = 1 << 52


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null and empty texts count as one."""
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    return F.coalesce(F.size(words), F.lit(1)).cast("bigint")


def text_topic(text: Column) -> Column:
    """What kind of text it is, by the first sign found: table, licence, contact or prose."""
    def has(part: str) -> Column:
        return F.contains(text, F.lit(part))

    return (
        F.when(has(" | "), "table").when(has("icense") | has("opyright"), "licence")
        .when(has("@") | has("://"), "contact").otherwise("prose")
    )


def _with_share(cells: DataFrame, margin: str, target: float | dict[str, float]) -> DataFrame:
    """``cells`` with <margin>_share: the target shares of the values that occur, as a part
    of their sum. A number is an exponent for the values' own token shares."""
    own = cells.groupBy(margin).agg(F.sum("tokens").alias("held"))
    if isinstance(target, dict):
        goal = F.coalesce(*[F.when(F.col(margin) == F.lit(k), F.lit(float(v))) for k, v in target.items()], F.lit(0.0))
    else:
        goal = F.pow("held", F.lit(float(target)))
    return cells.join(own.select(margin, goal.alias(f"{margin}_share")), margin)


def rake(cells: DataFrame, targets: dict[str, float | dict[str, float]], tolerance: float = 1e-4, max_passes: int = 200) -> DataFrame:
    """``cells`` (one column per margin, tokens) with ``weight``, whose sums over each
    margin's values match the target shares to within ``tolerance`` of the whole.

    Values without a target get weight zero. If targets contradict each other, the weights
    after ``max_passes`` are returned, for which the last margin holds."""
    for margin, target in targets.items():
        cells = _with_share(cells, margin, target)
    fitted = saved(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    sums = {m: float(r[0] or 0) for m in targets for r in [fitted.select(m, f"{m}_share").distinct().agg(F.sum(f"{m}_share")).first()]}
    for _ in range(0, max_passes, PASSES_PER_CHECK):
        for _ in range(PASSES_PER_CHECK):
            for margin in targets:
                held = F.sum("weight").over(Window.partitionBy(margin))
                goal = F.col(f"{margin}_share") / F.lit(sums[margin] or 1.0)
                fitted = fitted.withColumn("weight", F.when(held > 0, F.col("weight") * goal / held).otherwise(0.0))
        fitted = saved(fitted, "cells")
        off = [
            fitted.groupBy(m).agg(F.abs(F.sum("weight") - F.first(f"{m}_share") / F.lit(sums[m] or 1.0)).alias("off"))
            .agg(F.max("off")).first()[0] or 0.0 for m in targets
        ]
        if max(off, default=0.0) <= tolerance:
            break
    return fitted.select(*targets, "tokens", "weight")


def mix(
    docs: DataFrame, margins: dict[str, Column], targets: dict[str, float | dict[str, float]],
    scarce: float = 0.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``row`` (all its columns), ``tokens``, ``probability``, ``drawn``.

    ``margins`` names columns or expressions of ``docs``; ``targets`` has for each a dict of
    target shares, or an exponent that is applied to the present token shares: 1 keeps them,
    0 makes all values equal. A document's probability is in proportion to what its cell needs.
    The cell that falls shortest of its target is taken whole, and every margin's shares are
    met in expectation. With ``scarce`` above 0, all cells that fall shortest and together hold
    that part of the tokens are taken whole: the sample is larger, but misses the shares.

    The draw depends on doc_id, text and ``seed`` alone, so repeated rows are drawn together
    and a repeated run draws the same documents. A null margin value counts as the empty
    string, and a null or empty text as one token.
    """
    keys = [f"margin_{i}" for i in range(len(margins))]
    rows = docs.select(
        F.struct("*").alias("row"), word_count(F.col(text_col)).alias("tokens"),
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(_STEPS)).alias("draw"),
        *[F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in zip(keys, margins.values(), strict=True)],
    )
    cells = rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    fitted = rake(cells, {k: targets[m] for k, m in zip(keys, margins, strict=True)})
    ratio = F.col("weight") / F.col("tokens")
    most = fitted.agg(F.percentile(ratio, F.lit(1.0 - scarce), F.col("tokens"))).first()[0] or 1.0
    chances = fitted.select(*keys, F.least(F.lit(1.0), ratio / F.lit(most)).alias("probability"))
    return rows.join(broadcast_if_small(chances, CELL_BROADCAST_BYTES), keys).select(
        "row", "tokens", "probability", (F.col("draw") < F.col("probability") * F.lit(float(_STEPS))).alias("drawn"))
