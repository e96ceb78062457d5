"""Resample sources to match target weights, using pivotal dependent rounding.

Upsampling a source to 1.3 times its word count includes each document once, plus a second copy with
probability 0.3. Independent Bernoulli draws would miss the target by a random amount. Pivotal
rounding (Deville and Tillé, 1998) instead transfers probability mass between two documents,
preserving their expected word count, until one probability is 0 or 1. Each block passes at most one
fractional copy count to the next level of a tree reduction, and the last one per source is rounded
to the nearest integer. A source therefore misses its target by at most half a document, and no task
processes more than one block of it at a time.
"""

import functools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.tables import TableStore, with_row_numbers
from logfold.llm.text import document_key, with_document_key, text_or_empty, words


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_size: int = 2048,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs``, which must have a ``source`` column.

    ``weights`` has the columns ``source`` and ``weight``. ``budget`` times the total word count is
    allocated to sources by weight. Each target is capped at ``max_repeats`` times the source size,
    and the excess is redistributed to the other sources. Returns ``doc_id``, ``key``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words). The result is
    deterministic for the same rows and seed.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Null or empty text has size 0 and no copies. Rows
    with a null or duplicate id count separately. Empty input returns an empty result.
    """
    if budget < 0 or max_repeats < 1 or block_size < 2:
        raise ValueError("budget must be at least 0, max_repeats 1 and block_size 2")
    word_count = F.size(words(text_or_empty())).cast("long")
    with TableStore(docs.sparkSession, "mixing") as store:
        doc_sizes, n_rows = store.counted_step(
            docs.select(
                "doc_id",
                document_key("source").alias("key"),
                "source",
                word_count.alias("size"),
            )
        )
        targets = _compute_source_targets(
            doc_sizes, weights, budget, max_repeats, store
        )
        shuffled_docs = with_row_numbers(
            doc_sizes, ["source", F.xxhash64(F.lit(seed), "key"), "key"], store
        )
        expected_copies = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        unrounded_plan = _join_on_source(shuffled_docs, targets).withColumn(
            "copies", expected_copies
        )
        plan = _apply_pivotal_rounding(unrounded_plan, n_rows, block_size, seed, store)
        return store.result(plan.withColumn("taken", F.col("copies") * F.col("size")))


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, preserving all input columns.

    If several rows share an id, source and text, one of them is used for all their copies.
    """
    copy_counts = (
        plan_mix(docs, weights, **options).where("copies > 0").select("key", "copies")
    )
    return (
        with_document_key(docs, "source")
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by name with nulls last."""
    with TableStore(docs.sparkSession, "source-weights") as store:
        sources = store.step(docs.select("source").distinct())
        ranked_sources = with_row_numbers(
            sources, [F.col("source").asc_nulls_last()], store
        )
        weight = F.lit([float(value) for value in cycle])[F.col("number") % len(cycle)]
        return store.result(ranked_sources.select("source", weight.alias("weight")))


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: int,
    store: TableStore,
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per source. Only global sums reach the driver."""
    source_weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store.step(_join_on_source(source_sizes, source_weights, "left"))
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)

    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            budget * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(allocation, cap).alias("target")
            )
        allocation = remaining_budget * weight / uncapped_weight
        prev_n_capped = n_capped


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    renamed = sources.withColumnRenamed("source", "same_source")
    joined = df.join(renamed, F.col("source").eqNullSafe(F.col("same_source")), how)
    return joined.drop("same_source")


def _apply_pivotal_rounding(
    unrounded_plan: DataFrame,
    n_rows: int,
    block_size: int,
    seed: int,
    store: TableStore,
) -> DataFrame:
    """Round ``copies`` to integers by a tree reduction over growing ranges of row numbers."""
    is_integer = F.col("copies") == F.floor("copies")
    rounded_dfs = []
    fractional_df = unrounded_plan
    span = 1
    while span < n_rows:
        span *= block_size
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(span), "number"), 11)
            / 2**53
        )
        level_df = store.step(
            fractional_df.withColumns(
                {"coin": uniform_draw, "block": F.expr(f"number DIV {span}")}
            )
            .groupBy("source", "block")
            .applyInArrow(_round_block, unrounded_plan.schema.toNullable())
        )
        rounded_dfs.append(level_df.where(is_integer))
        fractional_df = level_df.where(~is_integer)
    combined_df = functools.reduce(DataFrame.unionByName, rounded_dfs, fractional_df)
    return combined_df.withColumn("copies", F.round("copies").cast("long")).drop(
        "number"
    )


def _round_block(block: pa.Table) -> pa.Table:
    """Round ``copies`` for all but at most one row, preserving the sum of ``size * copies``.

    Large documents are processed first, so the remaining fractional document tends to be small.
    """
    block = block.sort_by([("size", "descending"), ("number", "ascending")])
    copies, sizes, uniform_draws = (
        block[name].to_pylist() for name in ("copies", "size", "coin")
    )
    integer_parts, probs = zip(*(divmod(value, 1) for value in copies))
    probs, pivot = list(probs), None
    for i in [i for i, prob in enumerate(probs) if prob]:
        if pivot is not None:
            probs[pivot], probs[i] = transfer_probability_mass(
                probs[pivot], sizes[pivot], probs[i], sizes[i], uniform_draws[i]
            )
        if 0 < probs[i] < 1:
            pivot = i
        elif not 0 < probs[pivot] < 1:
            pivot = None
    rounded_copies = pa.array(
        [integer_part + prob for integer_part, prob in zip(integer_parts, probs)],
        pa.float64(),
    )
    column_index = block.schema.get_field_index("copies")
    return block.set_column(column_index, "copies", rounded_copies).drop_columns(
        ["coin", "block"]
    )


def transfer_probability_mass(
    p: float, p_size: int, q: float, q_size: int, uniform_draw: float
) -> tuple[float, float]:
    """Transfer size-weighted mass until ``p`` or ``q`` is 0 or 1, preserving both expectations."""
    max_transfer_to_p = min((1 - p) * p_size, q * q_size)
    max_transfer_to_q = min((1 - q) * q_size, p * p_size)
    mass = p * p_size + q * q_size
    if uniform_draw * (max_transfer_to_p + max_transfer_to_q) < max_transfer_to_q:
        return _allocate_mass(mass, p_size, q_size)
    return _allocate_mass(mass, q_size, p_size)[::-1]


def _allocate_mass(
    mass: float, first_size: int, second_size: int
) -> tuple[float, float]:
    if mass < first_size:
        return mass / first_size, 0.0
    return 1.0, min(1.0, (mass - first_size) / second_size)
