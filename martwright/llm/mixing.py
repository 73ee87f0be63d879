"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

If a source's target is 2.4 times its size, every document is included twice and the remainder is
sampled. Planning the sample shuffles only document sizes, not text. The plan reduces to one cutoff
rank per source, which is applied to each document in its existing partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martwright.llm.columns import pack, unpack, word_count
from martwright.llm.quantiles import weighted_cutoffs
from martwright.operators.ordering import with_partitioned_running_totals
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import materialize, working_tables


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_partitioned_running_totals(
        sources, [], [asc_nulls_last("source")], {"place": lit(1)}
    )
    return numbered.select(
        "source", lit(list(cycle))[(col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``share`` times the corpus word count.

    ``weights`` has a ``weight`` per ``source``. Null is treated as a regular source, and sources without
    a positive weight are not sampled. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed to the other sources by weight. Adds these columns:

    ``size``, ``source_size``  word counts of the document (0 for null text) and of its source
    ``target``                 target word count for the source
    ``copies``, ``taken``      number of copies selected, and their total word count

    Beyond the full copies, a document's inclusion probability is proportional to ``preference``, which
    defaults to ``log1p(size)``. Documents are ranked by the odds of a uniform random number divided by
    their inclusion odds. The sample size is fixed in words: the sample is the prefix of that ranking
    closest to the target, so the error is at most half a document. The random number is a hash of the
    id, text and ``seed``, so reruns are deterministic and identical rows get the same result.
    """
    size = word_count(col("text"))
    random = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    sampling_weight = (
        log1p(size)
        if preference is None
        else greatest(nanvl(preference, lit(0.0)), lit(0.0))
    )
    packed = pack(
        docs, source=struct("source"), size=size, random=random, liking=sampling_weight
    )

    with working_tables(docs.sparkSession) as store:
        doc_sizes = store(packed.drop("row"))
        quotas = store(
            _compute_quotas(
                store(_aggregate_sources(doc_sizes, weights)), share, max_copies
            )
        )
        ranked = join_lookup(doc_sizes, quotas, ["source"]).withColumn(
            "position", _pareto_rank()
        )
        by_rank = ranked.dropna(subset="position").groupBy("source", "position", "goal")
        points = by_rank.agg(F.sum("size").alias("weight"))
        plan = materialize(
            quotas.join(weighted_cutoffs(points, "source", store), "source", "left")
        )

    copies = col("whole") + when(_pareto_rank() <= col("cut"), 1).otherwise(0)
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack(
        join_lookup(packed, plan, ["source"]),
        **output_cols,
        copies=copies,
        taken=copies * col("size"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: object) -> DataFrame:
    """Return each row, unchanged, once per copy that ``plan_mix`` selects with the given ``options``."""
    row_col = "_" * max(map(len, docs.columns)) + "row"
    planned = plan_mix(docs.withColumn(row_col, struct("*")), weights, **options)
    return planned.select(inline(array_repeat(row_col, col("copies").cast("int"))))


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    source_weights = weights.groupBy(struct("source").alias("source")).agg(
        F.max(weight).alias("weight")
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(_preference_weighted_size()).cast("double").alias("liked_size"),
    )
    return totals.join(source_weights, "source", "left").fillna({"weight": 0.0})


def _preference_weighted_size() -> Column:
    """Return size times preference as a decimal, so that its sum does not depend on row order."""
    return (col("liking") * col("size")).cast("decimal(38, 12)")


def _compute_quotas(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Split each source's target into full copies (``whole``) and the remaining words to sample (``goal``)."""
    size = col("source_size")
    cap = col("source_size") * float(max_copies)
    scale = _words_per_weight(sources, cap, share)
    return (
        sources.withColumn(
            "target",
            when(col("weight") > 0, least(cap, col("weight") * scale)).otherwise(0.0),
        )
        .withColumn("whole", floor(col("target") / greatest(size, lit(1))))
        .withColumn("goal", col("target") - col("whole") * size)
        .drop("weight")
    )


def _words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Find the words per unit of weight by water-filling: uncapped sources cover the shortfall of capped ones."""
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * scale
        n_capped, target_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share,
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return float("inf")
        if n_capped <= prev_n_capped:
            return scale
        scale = (target_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _pareto_rank() -> Column:
    """Return a document's Pareto sampling rank, or null if it cannot be sampled.

    Documents with an inclusion probability of 1 or more all rank 0, with ties broken by their random numbers.
    """
    random = col("random")
    probability = try_divide(col("goal") * col("liking"), col("liked_size"))
    odds_ratio = (
        random / (1 - random) * greatest(1 - probability, lit(0.0)) / probability
    )
    return when(
        (probability > 0) & (col("size") > 0),
        struct(odds_ratio.alias("odds_ratio"), random),
    )
