"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The model is trained on a bounded sample of the labelled documents and then scores all documents
in one pass. Thresholds are calibrated on all labelled documents in the calibration split.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import sanitize_text
from cartlens.llm.text_cnn import CnnConfig, TextCnn
from cartlens.llm.tokens import batch_texts
from cartlens.llm.workers import ship_package
from cartlens.sources.scratch import stage

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are multiples of 1 / _STEPS.
_STEPS = 100


@dataclass(frozen=True)
class ToxicityConfig:
    """Training sample limits and threshold calibration settings.

    Training uses a hash-based sample of at most `most_rows` distinct, untruncated texts totalling
    at most `most_bytes`. One in `calibrate_every` labelled texts is held out from training for
    calibration. A language with fewer than `least_per_label` calibration texts in either class
    uses the default threshold.
    """

    network: CnnConfig = CnnConfig()
    most_rows: int = 10_000
    most_bytes: int = 32 << 20
    calibrate_every: int = 8
    least_per_label: int = 20


def flag_toxic(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> DataFrame:
    """Return doc_id, lang, score, threshold and flagged per row of `docs` (doc_id, text, lang).

    `labels` (doc_id, toxic) provides 0/1 labels for some documents. The score depends only on the
    full text, and null text is scored as empty. A document is flagged if its score is at or above
    its language's threshold; a null lang is treated as its own language. Null or unmatched labels
    are ignored, and conflicting labels resolve to toxic. IDs may be null or duplicated, and texts
    are deduplicated for training. Without labels nothing is flagged. Other columns are ignored,
    and empty input produces empty output.
    """
    model = fit_toxicity_model(docs, labels, config)
    columns = _predict_toxicity(docs, model).alias("score"), _is_calibration_row(
        config
    ).alias("aside")
    scored_df = stage(docs.select("doc_id", "lang", *columns))
    calibration_df = scored_df.filter("aside").join(_aggregate_labels(labels), "doc_id")
    thresholds_df = calibrate_thresholds(calibration_df, config.least_per_label)
    staged_thresholds = stage(thresholds_df.toDF("of", "calibrated"))
    threshold = F.coalesce("calibrated", F.lit(DEFAULT_THRESHOLD))
    return scored_df.join(
        staged_thresholds, F.col("lang").eqNullSafe(F.col("of")), "left"
    ).select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return doc_id and a toxicity score in [0, 1] for each row, using a fitted model."""
    return docs.select("doc_id", _predict_toxicity(docs, model).alias("score"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> TextCnn:
    """Train on a sample bounded by `config`. Only the sample is collected to the driver."""
    sample = collect_training_sample(docs, labels, config)
    cnn_config = config.network
    encoded = [
        text
        for batch in batch_texts(sample["text"])
        for text in cnn_config.encode(batch)
    ]
    return TextCnn(cnn_config).fit(encoded, sample["toxic"].to_numpy())


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig
) -> pa.Table:
    """Collect sampled texts and labels. Sampling on hashes avoids shuffling the other texts."""
    text = sanitize_text("text")
    sample_hash = F.xxhash64(F.lit(config.network.seed), text).alias("draw")
    eligible_df = docs.filter(~_is_calibration_row(config))
    sizes_df = eligible_df.select(
        "doc_id", sample_hash, F.octet_length(text).alias("size")
    )
    sample_keys = (
        sizes_df.join(_aggregate_labels(labels), "doc_id")
        .groupBy("draw")
        .agg(F.max("toxic").alias("toxic"), F.max("size").alias("size"))
        .filter(F.col("size") <= config.most_bytes)
        .orderBy("draw")
        .limit(config.most_rows)
        .toArrow()
    )
    sample_keys = sample_keys.filter(
        np.cumsum(sample_keys["size"].to_numpy()) <= config.most_bytes
    )
    sample_keys_df = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample_df = (
        docs.select(sample_hash, text.alias("text"))
        .join(sample_keys_df, "draw")
        .distinct()
    )
    return sample_df.toArrow().sort_by("draw").select(["text", "toxic"])


def calibrate_thresholds(scored_df: DataFrame, min_per_label: int = 20) -> DataFrame:
    """Return the threshold with the best F1 for each language, given lang, score and toxic.

    Ties are broken by distance to the default threshold, then by the lower value. Languages with
    too few rows in either class are omitted.
    """
    score_bin, toxic = F.col("step"), F.col("toxic")
    bins_df = scored_df.groupBy(
        "lang", F.floor(F.col("score") * _STEPS).alias("step")
    ).agg(F.sum(toxic).alias("toxic"), F.count("*").alias("rows"))
    histograms_df = bins_df.groupBy("lang").agg(
        F.collect_list(F.struct(score_bin, toxic, "rows")).alias("cells"),
        F.sum(toxic).alias("toxic"),
        F.sum("rows").alias("rows"),
    )

    def evaluate_cutoff(cutoff: Column) -> Column:
        flagged_bins = F.filter("cells", lambda hist_bin: hist_bin["step"] >= cutoff)
        true_pos, predicted_pos = (
            F.reduce(flagged_bins[name], F.lit(0.0), lambda acc, count: acc + count)
            for name in ("toxic", "rows")
        )
        f1 = 2 * true_pos / (predicted_pos + toxic)
        distance = F.abs(cutoff - DEFAULT_THRESHOLD * _STEPS)
        return F.struct(
            (-f1).alias("loss"), distance.alias("distance"), cutoff.alias("cut")
        )

    best = F.array_min(
        F.transform(F.sequence(F.lit(1), F.lit(_STEPS - 1)), evaluate_cutoff)
    )
    has_min_rows = F.least(toxic, F.col("rows") - toxic) >= max(min_per_label, 1)
    return histograms_df.filter(has_min_rows).select(
        "lang", (best["cut"] / _STEPS).alias("threshold")
    )


def _predict_toxicity(docs: DataFrame, model: TextCnn) -> Column:
    ship_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.hstack([model_bc.value.scores(batch) for batch in batch_texts(texts)])
        )

    return score(sanitize_text("text"))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    toxic = (F.col("toxic").cast("int") > 0).cast("int")
    return (
        labels.filter(toxic.isNotNull())
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )


def _is_calibration_row(config: ToxicityConfig) -> Column:
    """Flag calibration rows by text hash, so duplicate texts cannot leak across the split."""
    return F.pmod(F.xxhash64(sanitize_text("text")), F.lit(config.calibrate_every)) == 0
