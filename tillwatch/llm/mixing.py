"""Mix data sources to target weights using capped water-filling.

Each source gets a weighted share of the budget, capped at ``max_epochs`` times its size. That target is met with
full epochs over its documents plus one partial epoch in seeded random order. The text is never shuffled: the
partial epoch is defined by one hash cutoff per source, computed from a narrow three-column projection.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.expressions import text_or_empty, word_count
from tillwatch.operators.joins import null_safe_join, unique_column_name
from tillwatch.session import stored

# Weights are configured per source, so the number of sources is limited to what fits in a config mapping.
MAX_SOURCES = 250_000
_BITS_PER_STEP = 12

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source and redistributing the excess to the others.

    Sources reach their caps in order of size-to-weight ratio, so a single pass in that order is sufficient.
    A source without a weight is allocated 0. Any budget beyond the sum of the caps is left unallocated.
    """
    if budget < 0 or max_epochs < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("The budget, the epochs and the weights must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            remaining_budget * shares[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining_budget -= targets[source]
        remaining_weight -= shares[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times each document appears in the mix, weighted by ``source``.

    ``weights`` is a source-to-weight mapping, or a callable that builds one from the sources (in code point order,
    null last). ``size`` defaults to the word count, and the budget is ``budget_share`` of the total size. Adds the
    columns ``size``, ``source_size``, ``target`` (per source), ``repeats`` and ``taken`` (size times repeats).

    Each source's sampled size is within half a document of its target. Rows with the same ID share a sampling hash
    and count as one document here. Null is treated as a separate source. Zero-size documents, such as null texts,
    are repeated like any other document in their source. The result is deterministic for the same rows and seed.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else coalesce(size.cast("long"), lit(0))
    )
    sample_hash = xxhash64(lit(seed), coalesce(col("doc_id"), size))
    doc_hashes = stored(
        docs.select("source", size.alias("size"), sample_hash.alias("draw"))
    )
    source_stats = (
        doc_hashes.groupBy("source")
        .agg(F.sum("size"), count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    sizes = {source: source_size for source, source_size, _ in source_stats}
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    targets = allocate_budget(
        sizes, weights, Fraction(budget_share) * sum(sizes.values()), max_epochs
    )
    epochs = {
        source: divmod(target, sizes[source] or 1) for source, target in targets.items()
    }
    max_source_rows = max((row_count for _, _, row_count in source_stats), default=0)
    cutoffs = _find_cutoffs(
        doc_hashes,
        {source: float(rem) for source, (_, rem) in epochs.items() if rem},
        max_source_rows,
    )

    plan_col = unique_column_name("_plan", docs)
    hash_col = unique_column_name("_draw", docs)
    plans = docs.sparkSession.createDataFrame(
        [
            (
                source,
                (
                    sizes[source],
                    float(targets[source]),
                    epochs[source][0],
                    cutoffs.get(source),
                ),
            )
            for source in sizes
        ],
        f"source string, {plan_col} struct<size: bigint, target: double, whole: int, cutoff: bigint>",
    )
    plan = col(plan_col)
    repeats = plan["whole"] + when(col(hash_col) <= plan["cutoff"], 1).otherwise(0)
    planned = null_safe_join(
        docs.withColumns({"size": size, hash_col: sample_hash}),
        broadcast(plans),
        ["source"],
        "left",
    )
    sampled_size = col("size") * repeats
    new_columns = {
        "source_size": plan["size"],
        "target": plan["target"],
        "repeats": repeats,
        "taken": sampled_size,
    }
    return planned.withColumns(new_columns).drop(plan_col, hash_col)


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Repeat each row as specified by ``plan_mix``, using word count as the size. Columns are unchanged."""
    nested = docs.select(struct("*").alias("document"), "doc_id", "text", "source")
    planned = plan_mix(
        nested, weights, budget_share=budget_share, max_epochs=max_epochs, seed=seed
    )
    return planned.select(inline(array_repeat("document", "repeats")))


def _find_cutoffs(
    doc_hashes: DataFrame, target_sizes: Mapping[Source, float], max_source_rows: int
) -> dict[Source, int]:
    """Return the hash cutoff for each source at which the cumulative size is closest to its target size.

    Each step buckets rows by a longer hash prefix, sums their sizes and narrows the search to the bucket where the
    running total reaches the target. This limits each window partition to a few thousand rows for any source size.
    """
    steps = max(0, max_source_rows.bit_length() - 1) // _BITS_PER_STEP
    search_state = [
        (source, target_size, 0) for source, target_size in target_sizes.items()
    ]
    in_selected_bucket, boundary_buckets = lit(True), []
    bucket_window = Window.partitionBy("source").orderBy("range")
    for shift in [*(64 - _BITS_PER_STEP * step for step in range(1, steps + 1)), 0]:
        state_df = doc_hashes.sparkSession.createDataFrame(
            search_state, "source string, wanted double, chosen bigint"
        )
        buckets = (
            null_safe_join(doc_hashes, broadcast(state_df), ["source"], "inner")
            .filter(in_selected_bucket)
            .groupBy("source", "wanted", shiftright("draw", shift).alias("range"))
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "missing",
                col("wanted") - (F.sum("size").over(bucket_window) - col("size")),
            )
        )
        boundary_buckets = buckets.filter("missing > 0 AND missing <= size").collect()
        search_state = [
            (row.source, row.missing, row.range) for row in boundary_buckets
        ]
        in_selected_bucket = shiftright("draw", shift) == col("chosen")
    return {
        row.source: row.range - (2 * row.missing < row.size) for row in boundary_buckets
    }
