"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source's target is first filled with full copies of all its documents. The remainder is sampled with inclusion
probability proportional to document size; documents whose probability reaches 1 are always included. The others are
sampled without replacement: they are ranked by the odds of a uniform random number divided by their inclusion odds,
and a fixed number is taken from the top.

A fixed document count does not bound the word count, so the sample is stratified by *size class* (power-of-two
buckets). Each class's sample size is the sum of its probabilities, stochastically rounded. Classes are processed from
largest to smallest, and each one's word count error is redistributed over the smaller ones. A source therefore ends up
within half a document of its target. Inclusion frequencies match the sampling design, except in a source with so few
documents that one of them would overshoot the target, or is needed to reach it.

No step sorts or collects a source's documents: windows run over histograms, or over one narrow band of ranks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import WORD_PATTERN, broadcast_if_small, stored, text_or_empty
from hazecast.operators.ranking import Ranking

_BAND_RESOLUTION = 64


class MixConfig(NamedTuple):
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source name to weight (unlisted sources get 0), or a sequence of weights
    assigned round-robin to the sources in code-point order, nulls last. A total of ``budget`` times the corpus word
    count is split among the sources by weight. Each source is capped at ``max_copies`` times its own word count, and
    any excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0


def _sampling_columns() -> list[Column]:
    """Return a non-null join key that sorts like the source (nulls last), the word count, and a hash for sampling."""
    source_key = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )
    return [
        source_key.alias("source_key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()).alias("identity"),
    ]


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = ["1" if name is None else f"0{name}" for name in weights]
        weight_map = F.map_from_arrays(
            F.lit(keys), F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, "source_key"))
        )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("position") % len(weights)).cast("int"),
    )
    return (
        Ranking(sources, [F.col("source_key")])
        .numbered()
        .select(*sources.columns, weight.alias("weight"))
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    max_words = (F.col("source_size") * config.max_copies).cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(weight * level, max_words))
        level = next_level


def _inclusion_probability() -> Column:
    return F.least(F.col("size") * F.col("chance_per_word"), F.lit(1.0))


def _build_sampling_plans(targets: DataFrame, size_histogram: DataFrame) -> DataFrame:
    """Compute each source's full copy count (``whole``), ``chance_per_word`` and expected ``sample_size`` in documents."""
    full_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    df = size_histogram.join(targets.withColumn("whole", full_copies), "source_key")
    source_window = Window.partitionBy("source_key")
    words = F.col("size") * F.col("count")
    # Each size gives a candidate per-word probability, assuming all larger documents are included. The maximum is correct.
    larger_words = F.col("source_size") - F.sum(words).over(
        source_window.orderBy("size")
    )
    remaining_words = (
        F.col("target") - F.col("whole") * F.col("source_size") - larger_words
    )
    candidate_rate = F.try_divide(
        remaining_words,
        F.sum(words.cast("double") * F.col("size")).over(source_window.orderBy("size")),
    )
    df = df.withColumn("supposed", candidate_rate)
    df = df.withColumn(
        "chance_per_word", F.greatest(F.max("supposed").over(source_window), F.lit(0.0))
    )
    expected_docs = F.when(
        _inclusion_probability() < 1, _inclusion_probability() * F.col("count")
    ).otherwise(0)
    return df.groupBy(
        "source_key", "source_size", "target", "whole", "chance_per_word"
    ).agg(F.round(F.sum(expected_docs)).cast("long").alias("sample_size"))


def _size_class() -> Column:
    return F.length(F.bin("size"))


def _uniform_from_hash(seed: int, *column_names: str) -> Column:
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *column_names), 12) + 0.5
    ) / 2.0**52


def _sampling_rank(seed: int) -> Column:
    """Return the log ratio of a document's random odds to its inclusion odds."""
    uniform = _uniform_from_hash(seed, "identity")
    probability = _inclusion_probability()
    return F.log(uniform / (1 - uniform)) - F.log(
        F.try_divide(probability, 1 - probability)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once."""
    return F.transform(F.array(value), func)[0]


def _convert_amount(
    bands: Column, amount: Column, from_unit: str, to_unit: str
) -> Column:
    """Convert ``amount`` between "documents" and "words", counting from the top of a size class's ranking."""

    def band_contribution(band: Column, target: Column) -> Column:
        return band[to_unit] * F.greatest(
            F.lit(0.0),
            F.least(
                F.lit(1.0), (target - band[f"{from_unit}_before"]) / band[from_unit]
            ),
        )

    return _bind_once(
        amount,
        lambda target: F.aggregate(
            bands, F.lit(0.0), lambda acc, band: acc + band_contribution(band, target)
        ),
    )


def _sample_size(class_stats: Column, remaining_words: Column) -> Column:
    """Return a size class's share of ``remaining_words`` as a document count.

    The count is clamped so that it fits the remaining words and leaves no more than the smaller classes can supply.
    """
    proportional_docs = F.floor(
        class_stats.expected_documents * remaining_words / class_stats.expected_words
        + class_stats.rounding
    )
    max_docs = F.floor(
        _convert_amount(class_stats.bands, remaining_words, "words", "documents")
    )
    min_docs = F.ceil(
        _convert_amount(
            class_stats.bands,
            remaining_words - class_stats.smaller_words,
            "words",
            "documents",
        )
    )
    shortfall = (
        remaining_words
        - class_stats.smaller_words
        - _convert_amount(class_stats.bands, max_docs, "documents", "words")
    )
    excess = (
        _convert_amount(class_stats.bands, min_docs, "documents", "words")
        - remaining_words
    )
    nearest_bound = F.when(excess < shortfall, min_docs).otherwise(max_docs)
    return F.when(
        min_docs <= max_docs, F.least(F.greatest(proportional_docs, min_docs), max_docs)
    ).otherwise(nearest_bound)


def _find_cutoff_bands(ranked: DataFrame, seed: int) -> DataFrame:
    """Find the cutoff ``band`` per source and sampled ``size_class``, and the documents needed from it (``missing``)."""
    probability = _inclusion_probability()
    metrics = {
        "documents": F.lit(1),
        "words": F.col("size"),
        "chances": probability,
        "likely": probability * F.col("size"),
    }
    bands = ranked.groupBy("source_key", "size_class", "band").agg(
        *[F.sum(metrics[name]).alias(name) for name in metrics]
    )
    band_window = Window.partitionBy("source_key", "size_class").orderBy("band")
    prefix_sums = {
        f"{name}_before": F.sum(name).over(band_window) - F.col(name)
        for name in ("documents", "words")
    }
    by_class = bands.withColumns(prefix_sums).groupBy("source_key", "size_class")
    class_window = Window.partitionBy("source_key").orderBy("size_class")
    class_stats_df = by_class.agg(
        F.sort_array(
            F.collect_list(F.struct("band", "documents", "words", *prefix_sums))
        ).alias("bands"),
        F.sum("chances").alias("expected_documents"),
        F.sum(F.sum("likely")).over(class_window).alias("expected_words"),
        (F.sum(F.sum("words")).over(class_window) - F.sum("words")).alias(
            "smaller_words"
        ),
        _uniform_from_hash(seed, "source_key", "size_class").alias("rounding"),
    )
    classes_desc = F.sort_array(
        F.collect_list(F.struct(*class_stats_df.columns[1:])), asc=False
    ).alias("classes")

    def allocate_class(state: Column, class_stats: Column) -> Column:
        def next_state(num_docs: Column) -> Column:
            cutoff_band = F.filter(
                class_stats.bands,
                lambda band: (num_docs - band.documents_before).between(
                    1, band.documents
                ),
            )
            new_cutoffs = F.transform(
                cutoff_band,
                lambda band: F.array(
                    class_stats.size_class, band.band, num_docs - band.documents_before
                ),
            )
            remaining_words = state.left - _convert_amount(
                class_stats.bands, num_docs, "documents", "words"
            )
            return F.struct(
                remaining_words.alias("left"),
                F.concat(state.ends, new_cutoffs).alias("ends"),
            )

        return _bind_once(_sample_size(class_stats, state.left), next_state)

    target_words = F.round(F.col("classes")[0].expected_words, 3)
    initial_state = F.struct(
        target_words.alias("left"), F.array().cast("array<array<long>>").alias("ends")
    )
    cutoff = F.explode(
        F.aggregate("classes", initial_state, allocate_class).ends
    ).alias("end")
    cutoffs_df = (
        class_stats_df.groupBy("source_key")
        .agg(classes_desc)
        .select("source_key", cutoff)
    )
    return cutoffs_df.selectExpr(
        "source_key", "int(end[0]) AS size_class", "end[1] AS band", "end[2] AS missing"
    )


def _compute_cutoffs(
    doc_stats: DataFrame, sampling_plans: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``cutoffs``, a map from sampled size class to the rank of its last selected document."""
    stratum_keys = ["source_key", "size_class"]
    probability = _inclusion_probability()
    ranked = (
        doc_stats.join(broadcast_if_small(sampling_plans), "source_key")
        .filter((probability > 0) & (probability < 1))
        .withColumns({"size_class": _size_class(), "rank": _sampling_rank(config.seed)})
        # The cutoff is near rank 0, and closer for larger samples. Bands are narrow there and widen geometrically.
        .withColumn(
            "band",
            F.floor(
                _BAND_RESOLUTION
                * F.asinh(F.col("rank") * F.sqrt(F.col("sample_size") + 1))
            ),
        )
    )
    cutoff_band_docs = ranked.join(
        broadcast_if_small(stored(_find_cutoff_bands(ranked, config.seed))),
        [*stratum_keys, "band"],
    )
    rank_counts = cutoff_band_docs.groupBy(*stratum_keys, "missing", "rank").count()
    cumulative_counts = rank_counts.withColumn(
        "so_far", F.sum("count").over(Window.partitionBy(*stratum_keys).orderBy("rank"))
    )
    cutoffs_by_source = cumulative_counts.filter(
        "so_far >= missing AND so_far - count < missing"
    ).groupBy("source_key")
    return cutoffs_by_source.agg(
        F.map_from_entries(F.collect_list(F.struct("size_class", "rank"))).alias(
            "cutoffs"
        )
    )


def _with_copy_counts(
    df: DataFrame, doc_stats: DataFrame, config: MixConfig
) -> DataFrame:
    """Plan the mix from the materialized ``doc_stats`` and add ``copies`` to ``df``, which has the same sampling columns."""
    size_histogram = stored(
        doc_stats.groupBy("source_key", "size").count().hint("rebalance")
    )
    sources = stored(
        size_histogram.groupBy("source_key").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
    )
    sampling_plans = stored(
        _build_sampling_plans(
            _with_targets(
                stored(_with_source_weights(sources, config.weights)), config
            ),
            size_histogram,
        )
    )
    mix_plan = stored(
        sampling_plans.join(
            _compute_cutoffs(doc_stats, sampling_plans, config), "source_key", "left"
        )
    )
    is_sampled = (_inclusion_probability() >= 1) | (
        _sampling_rank(config.seed) <= F.try_element_at("cutoffs", _size_class())
    )
    copies = (
        F.when(F.col("size") == 0, 0)
        .when(is_sampled, F.col("whole") + 1)
        .otherwise(F.col("whole"))
    )
    return df.join(broadcast_if_small(mix_plan), "source_key").withColumn(
        "copies", copies.cast("int")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row, stating how much the document contributes to the mix.

    The columns are ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the words ``taken``
    and the number of ``copies``. Random numbers are derived from ``doc_id``, text and seed, so the result is
    deterministic under any partitioning.

    Null text has size 0, and documents without words are never selected. Null is treated as a separate source. Rows
    with the same ``doc_id`` (including null) and text are counted separately but tie in rank, so either all or none
    are selected. Other columns are ignored, and empty input gives no rows. Long texts are never truncated.
    """
    doc_stats = stored(docs.select("doc_id", *_sampling_columns()))
    words_taken = (F.col("size") * F.col("copies")).alias("taken")
    return _with_copy_counts(doc_stats, doc_stats, config).select(
        "doc_id", "size", "source_size", "target", words_taken, "copies"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row, with all its columns, once per copy assigned by ``plan_mix``."""
    rows = docs.select(F.struct("*").alias("row"), *_sampling_columns())
    planned = _with_copy_counts(rows, stored(rows.drop("row")), config)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )
