"""Mixing documents to target shares of source, language and topic.

Tokens are counted per cell, one combination of source, language and topic. Iterative proportional
fitting scales the cells to each target in turn until all hold at once, and every document is then
drawn with its cell's probability. No document is drawn twice, so the sample is only as large as its
target shares allow.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.llm.joins import broadcast_if_small
from civiclink.session import stored
from civiclink.sources.tables import table_path

DIMENSIONS = ("source", "lang", "topic")
# Targets are natural shares to this power: below 1, rare sources and languages gain.
TEMPER = 0.9
# Share of all tokens that the sample keeps at most.
BUDGET = 0.9
# Difference between a share and its target that counts as met.
TOLERANCE = 1e-3

log = logging.getLogger(__name__)


def tempered_targets(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """(dimension, target): every value's natural share to ``power``, summing to 1."""
    shares = cells.groupBy(dimension).agg(F.sum("tokens").cast("double").alias("n"))
    total = shares.agg(F.sum(F.pow("n", F.lit(power)))).first()[0] or 1.0
    return shares.select(dimension, (F.pow("n", F.lit(power)) / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, rounds: int = 50) -> tuple[DataFrame, float]:
    """``cells`` with ``weight``, shares that meet every target within ``tolerance``, and the gap left.

    ``targets`` maps a dimension to a table (dimension, target). Each round scales the weights to
    one dimension after the other. Targets that no weights can meet together leave a gap above the
    tolerance after ``rounds`` rounds; it is logged as a warning and returned.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    out, gap = cells.withColumn("weight", F.col("tokens") / F.lit(float(total))), 1.0
    for _ in range(rounds):
        gaps = F.lit(0.0)
        for name, target in targets.items():
            share = out.groupBy(name).agg(F.sum("weight").alias("_share")).join(target, name)
            out = (out.drop("_share", "target").join(share, name)
                   .withColumn("_gap", F.abs(F.col("_share") - F.col("target")))
                   .withColumn("weight", F.when(F.col("_share") > 0, F.col("weight") * F.col("target") / F.col("_share")).otherwise(0.0)))
            gaps = F.greatest(gaps, F.col(f"_gap_{name}"))
            out = out.withColumnRenamed("_gap", f"_gap_{name}")
        out = stored(out.withColumn("_worst", gaps).drop("_share", "target", *[f"_gap_{n}" for n in targets]), "mix")
        gap = out.agg(F.max("_worst")).first()[0] or 0.0
        out = out.drop("_worst")
        if gap <= tolerance:
            break
    else:
        log.warning("target shares are still %.4f off after %d rounds", gap, rounds)
    return out, gap


def sampling_rates(cells: DataFrame, budget: float = BUDGET) -> DataFrame:
    """``cells`` with ``probability``, so that the expected sample holds ``budget`` of all tokens.

    Probabilities follow weight / tokens. A cell that would need more than all its documents gives
    all of them, and the common factor rises until the budget is met.
    """
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    kept = lambda factor: F.sum(F.least(F.lit(1.0), ratio * F.lit(factor)) * F.col("tokens"))
    total, least, most = cells.agg(F.sum("tokens"), F.min(F.when(ratio > 0, ratio)), F.max(ratio)).first()
    if not most:
        return cells.withColumn("probability", F.lit(1.0))
    low, high = 0.0, 1.0 / least
    for _ in range(4):  # 32 factors a pass narrow the range by a million
        factors = [low + (high - low) * i / 32 for i in range(33)]
        sums = cells.agg(*[kept(x).alias(f"s{i}") for i, x in enumerate(factors)]).first()
        enough = next((i for i, s in enumerate(sums) if s >= budget * total), 32)
        low, high = factors[max(0, enough - 1)], factors[enough]
    return cells.withColumn("probability", F.least(F.lit(1.0), ratio * F.lit(high)))


def reachable_budget(cells: DataFrame, targets: dict[str, DataFrame], budget: float = BUDGET, tolerance: float = TOLERANCE) -> tuple[float, float]:
    """The largest share of all tokens, up to ``budget``, whose sample meets its targets, and the gap it leaves.

    The more a sample holds, the more cells run out of documents and fall behind. Shares may be
    ``tolerance`` further off than in the smallest sample, so a cell too rare to be noticed in any share does
    not limit the rest.
    """
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0)
    total, least, most = cells.agg(F.sum("tokens"), F.min(F.when(ratio > 0, ratio)), F.max(ratio)).first()
    if not most:
        return 1.0, 0.0
    wanted = reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("name"), F.col(name).alias("value"), "target") for name, t in targets.items()])
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in targets])).alias("v")
    low, high, best, allowed = 1 / most, 1 / least, None, None
    for _ in range(3):  # each pass narrows the range to one of 24 steps
        factors = [low * (high / low) ** (i / 24) for i in range(25)]
        tried = cells.select("*", F.posexplode(F.array(*[F.lit(f) for f in factors])).alias("step", "factor"))
        kept = (tried.select("step", (F.least(F.lit(1.0), ratio * F.col("factor")) * F.col("tokens")).alias("kept"), values)
                .groupBy("step", "v.name", "v.value").agg(F.sum("kept").alias("kept")))
        sums = kept.groupBy("step", "name").agg(F.sum("kept").alias("sample"))
        gaps = (kept.join(sums, ["step", "name"]).join(wanted, ["name", "value"]).groupBy("step")
                .agg(F.max("sample").alias("sample"), F.max(F.abs(F.col("kept") / F.col("sample") - F.col("target"))).alias("gap")).orderBy("step").collect())
        allowed = gaps[0].gap + tolerance if allowed is None else allowed
        fits = [r for r in gaps if r.gap <= allowed and r.sample <= budget * total]
        if not fits:  # even the smallest sample is over the budget, so no cell runs out
            return (budget, gaps[0].gap) if best is None else best
        best = (fits[-1].sample / total, fits[-1].gap)
        low, high = factors[fits[-1].step], factors[min(24, fits[-1].step + 1)]
        if low == high:
            break
    return best


def given_targets(cells: DataFrame, dimension: str, shares: dict[str, float], power: float = TEMPER) -> DataFrame:
    """(dimension, target): the shares asked for; values not named divide what is left like tempered natural shares.

    Named values without any document are left out, and the rest is scaled to sum to 1.
    """
    asked = F.create_map(*[x for value, share in shares.items() for x in (F.lit(value), F.lit(float(share)))])
    natural = tempered_targets(cells, dimension, power).select(dimension, "target", F.try_element_at(asked, F.col(dimension)).alias("asked"))
    others, present = natural.agg(F.sum(F.when(F.col("asked").isNull(), F.col("target"))), F.sum("asked")).first()
    rest = max(0.0, 1.0 - sum(shares.values())) if others else 0.0
    total = (present or 0.0) + rest
    if not total:
        raise ValueError(f"no document has a {dimension} with a target above zero")
    return natural.select(dimension, (F.coalesce("asked", F.col("target") * F.lit(rest / (others or 1.0))) / F.lit(total)).alias("target"))


def text_form(text: str = "text") -> Column:
    """A coarse topic by form: what a text holds most of besides plain words."""
    rate = lambda pattern: F.regexp_count(F.col(f"`{text}`"), F.lit(pattern))
    marks = F.array(F.struct(rate(r"\d").alias("n"), F.lit("figures").alias("form")),
                    F.struct((rate(r"[?!]") * 2).alias("n"), F.lit("speech").alias("form")),
                    F.struct(rate(r"[#*$%&|<>{}=]").alias("n"), F.lit("markup").alias("form")))
    top = F.array_max(marks)
    return F.when(F.coalesce(top["n"], F.lit(0)) * 100 >= F.greatest(F.lit(100), F.length(f"`{text}`")), top["form"]).otherwise("prose")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", topic: Column | None = None,
        power: float = TEMPER, budget: float = BUDGET, seed: int = 7, shares: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """A sample of ``docs`` whose tokens follow the target shares, as (row, topic, tokens, probability).

    ``shares`` asks for shares of tokens, such as {"lang": {"en": 0.5}}; without it, targets are natural
    shares to ``power``. The sample holds ``budget`` of all tokens, or less where the targets would need
    more of a cell than there is. A gap that remains between targets and expected shares is logged as a warning.
    ``row`` holds the document's own columns. Tokens are words between white space; a null text has
    none and is drawn like its cell. Null sources and languages form a category of their own. The
    draw depends on key and seed only, so a rerun gives the same sample; rows without a key are drawn by
    their text, source and language.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("source", F.lit("")).alias("source"),
                       F.coalesce("lang", F.lit("")).alias("lang"), (text_form(text) if topic is None else topic).alias("topic"),
                       F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"))
    cells = rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells, "cells")
    targets = {name: stored(given_targets(cells, name, shares[name], power) if shares and name in shares
                            else tempered_targets(cells, name, power), "targets") for name in DIMENSIONS}
    raked, _ = rake(cells, targets)
    reachable, gap = reachable_budget(raked, targets, budget)
    if reachable < budget:
        log.info("the sample holds %.3f of all tokens instead of %.3f, to meet its targets", reachable, budget)
    rates = sampling_rates(raked, reachable)
    if gap > 2 * TOLERANCE:
        log.warning("shares of the sample are up to %.4f off their targets", gap)
    rates = broadcast_if_small(rates.select(*DIMENSIONS, "probability"))
    own = F.col(f"row.`{key}`")
    hashed = F.when(own.isNotNull(), F.xxhash64(own, F.lit(seed))).otherwise(F.xxhash64(F.col(f"row.`{text}`"), "source", "lang", F.lit(seed)))
    draw = F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))
    return rows.join(rates, list(DIMENSIONS)).where(draw < F.col("probability")).select("row", "topic", "tokens", "probability")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents drawn for the mix, with their topic, tokens and probability."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return mix(docs).select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability")
