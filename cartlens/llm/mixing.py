"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of `target / source_size`. These counts are accumulated
per source from a random offset, and a document is emitted once for each integer that the running
total crosses at its position. Each document is therefore sampled its expected number of times,
rounded up or down. Documents are sorted by size, which keeps each source's sampled word count
within one document of its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.rows import join_one_row_per_key, pack_rows, row_key, with_rank
from cartlens.llm.text import word_count
from cartlens.sources.scratch import stage

# Use exact decimals so that rounding errors can never add a copy beyond the limit.
_FRACTION_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Weights and limits that determine how many words to sample from each source.

    A total of `budget` times the corpus word count is allocated to the sources in proportion to
    their weights. Each source is capped at `most_epochs` times its own word count, and the excess
    is redistributed among the others. `weights` maps each source (or None) to its weight; unlisted
    sources get zero. A sequence of weights is instead assigned round-robin to the sources in code
    point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    most_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.most_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and no weight or limit may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each row of `docs` (doc_id, text, source).

    Returns one row per input row with doc_id, source, size (word count of the full text),
    source_size, target, copies and taken (copies times size). The result depends on the seed, not
    on the partitioning. A null or empty text has size 0 and is never sampled. Null is treated as
    its own source. Ids may be null, and duplicate rows count as separate documents. A seeded hash
    breaks ties on size. Other columns are ignored, and empty input returns no rows.
    """
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    metric_cols = ["size", "source_size", "target", "copies", sampled_words]
    return _with_copy_counts(docs, config).select("key.doc_id", "source", *metric_cols)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row according to `plan_mix`, numbering the copies from 0 in `epoch`.

    An existing `epoch` column is replaced. Rows with the same id, source and text are all
    represented by one of them.
    """
    agg_exprs = F.sum("copies").alias("copies"), (F.count("*") > 1).alias("repeated")
    copy_counts = stage(
        _with_copy_counts(docs, config)
        .groupBy("key")
        .agg(*agg_exprs)
        .filter("copies > 0")
    )
    docs = docs.drop("epoch")
    duplicate_keys = copy_counts.filter("repeated")
    sampled = pack_rows(docs, "source").join(copy_counts.filter("NOT repeated"), "key")
    if not duplicate_keys.isEmpty():
        sampled = sampled.union(join_one_row_per_key(docs, duplicate_keys, "source"))
    epoch = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
    return sampled.select("row", epoch).select("row.*", "epoch")


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    key = row_key("source").alias("key")
    size = word_count("text").alias("size")
    doc_sizes = stage(docs.select(key, F.col("source").cast("string"), size))
    targets = stage(
        _compute_source_targets(doc_sizes, config).withColumnRenamed("source", "name")
    )
    sort_cols = ["size", F.xxhash64(F.lit(config.seed), "key"), "key"]
    ranked = with_rank(doc_sizes, F.col("source"), sort_cols)

    sampling_rate = F.try_divide("target", "source_size").cast(_FRACTION_TYPE)
    offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.lit(10**12)) / 1e12
    ).cast(_FRACTION_TYPE)

    def cumulative_copies(n_docs: Column) -> Column:
        return F.floor(n_docs.cast("decimal(18, 0)") * sampling_rate + offset).cast(
            "long"
        )

    copies = cumulative_copies(F.col("rank") + 1) - cumulative_copies(F.col("rank"))
    joined = ranked.join(targets, F.col("source").eqNullSafe(F.col("name")))
    return joined.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size and target word count.

    There may be many sources, so only global aggregates are collected to the driver.
    """
    sources = stage(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = _with_weights(sources, config.weights)
    weight = F.col("weight")
    max_words = F.col("source_size") * float(config.most_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > max_words
        remaining_budget = F.sum("source_size") * float(config.budget) - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            target = F.least(weight * scale, max_words).alias("target")
            return sources.select("source", "source_size", target)
        scale = next_scale


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        names = F.lit(list(named_weights)).cast("array<string>")
        lookup = F.map_from_arrays(
            names, F.lit(list(named_weights.values())).cast("array<double>")
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            lookup[source]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_rank(sources, F.lit(0), [source.asc_nulls_last()])
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return stage(
        ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )
    )
