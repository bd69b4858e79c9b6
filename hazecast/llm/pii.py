"""Detect and redact PII: high-recall patterns generate candidate spans, and gradient-boosted trees classify them."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.frames import select_ids_and_texts, stored, text_or_empty
from hazecast.llm.pii_examples import SPANS_TYPE
from hazecast.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    certain_spans,
    extract_span_features,
)
from hazecast.llm.words import split_batches
from hazecast.session import new_scratch_dir

_CANDIDATE_SCHEMA = "example long, kind string, features array<double>, label double"
_REDACTION_SCHEMA = (
    f"doc_id long, certain_spans {SPANS_TYPE}, spans {SPANS_TYPE}, text string"
)
_CANDIDATE_BATCH_SIZE = 10_000
_MARGIN_STEP = 0.02


class TreeEnsemble(NamedTuple):
    """Boosted trees flattened into per-node arrays. A leaf points to itself, and its ``value`` includes the tree weight."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.value[nodes].sum(axis=1)


class PiiDetector(NamedTuple):
    """A tree ensemble with per-kind thresholds. A candidate is PII if its margin reaches the threshold for its kind."""

    trees: TreeEnsemble
    thresholds: dict[str, float]


def export_trees(spark: SparkSession, model: GBTClassificationModel) -> TreeEnsemble:
    """Export Spark ML trees to NumPy arrays so tasks can score inline, avoiding a join of texts to their candidates."""
    model_dir = new_scratch_dir(spark)
    model.write().save(model_dir)
    nodes = sorted(
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*").collect()
    )
    node_index = {(node.treeID, node.id): index for index, node in enumerate(nodes)}
    weights = model.treeWeights

    def flatten_node(node: Row) -> tuple:
        if node.leftChild < 0:
            return (
                0,
                0.0,
                *[node_index[node.treeID, node.id]] * 2,
                node.prediction * weights[node.treeID],
            )
        children = (
            node_index[node.treeID, node.leftChild],
            node_index[node.treeID, node.rightChild],
        )
        return (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            *children,
            0.0,
        )

    roots = np.array([node_index[tree_id, 0] for tree_id in range(len(weights))])
    return TreeEnsemble(
        roots, *map(np.array, zip(*map(flatten_node, nodes), strict=True))
    )


def build_labelled_candidates(examples: DataFrame) -> DataFrame:
    """Return each candidate span's ``features`` and ``label``, which is 1 if it exactly matches a ground-truth span."""
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATE_SCHEMA))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            rows = (
                {
                    "example": example["example"],
                    "kind": span.kind,
                    "features": extract_span_features(example["text"], span),
                    "label": float(span._asdict() in (example["spans"] or ())),
                }
                for example in chunk.to_pylist()
                for span in find_candidate_spans(example["text"])
            )
            yield from (
                pa.RecordBatch.from_pylist(batch, schema)
                for batch in batched(rows, _CANDIDATE_BATCH_SIZE)
            )

    return examples.select(
        F.xxhash64("text").alias("example"), text_or_empty(), "spans"
    ).mapInArrow(label_batches, _CANDIDATE_SCHEMA)


def calibrate_threshold(
    bins: Sequence[tuple[float, float, int]], min_probability: float
) -> float:
    """Return the margin at which a candidate's probability of being PII reaches ``min_probability``.

    ``bins`` holds (margin, positives, total) for the held-out candidates. The threshold is placed where the cumulative
    sum of ``positives - min_probability * total`` peaks in descending margin order, which is where the isotonic
    regression of label on margin crosses ``min_probability``. It lies midway between two bins.
    """
    bins = sorted(bins, reverse=True)
    gains = [
        0.0,
        *accumulate(
            positives - min_probability * total for _, positives, total in bins
        ),
    ]
    num_accepted_bins = gains.index(max(gains))
    if not num_accepted_bins:
        return float("inf")
    lower_margin = (
        bins[num_accepted_bins][0]
        if num_accepted_bins < len(bins)
        else bins[-1][0] - _MARGIN_STEP
    )
    return (bins[num_accepted_bins - 1][0] + lower_margin) / 2


def train_detector(
    examples: DataFrame,
    max_examples: int = 20_000,
    min_probability: float = 0.6,
    rounds: int = 20,
    depth: int = 6,
) -> PiiDetector:
    """Fit boosted trees on three quarters of the examples, and calibrate a threshold per kind on the rest.

    ``examples`` has ``text`` and its ground-truth ``spans``. At most ``max_examples`` rows are used, sampled by hash.
    For a kind with no positive held-out candidate, the detector adds nothing to the rule-based spans.
    """
    spark = examples.sparkSession
    sample = (
        examples.orderBy(F.xxhash64("text"))
        .limit(max_examples)
        .repartition(spark.sparkContext.defaultParallelism)
    )
    candidates = stored(build_labelled_candidates(sample))
    is_held_out = F.pmod("example", F.lit(4)) == 0
    feature_vector = array_to_vector("features").alias("features")
    # The sample is bounded, so use a single sorted partition to get the same trees on any cluster.
    training = (
        candidates.where(~is_held_out)
        .repartition(1)
        .sortWithinPartitions("example", "features", "label")
    )
    training = training.select(feature_vector, "label")
    model = GBTClassifier(
        maxIter=rounds, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    ).fit(training)

    scored = model.transform(
        candidates.where(is_held_out).select("kind", feature_vector, "label")
    )
    margin = F.round(vector_to_array("rawPrediction")[1] / _MARGIN_STEP) * _MARGIN_STEP
    bins = scored.groupBy("kind", margin).agg(F.sum("label"), F.count("*")).collect()
    thresholds = {
        kind: calibrate_threshold(
            [row[1:] for row in bins if row.kind == kind], min_probability
        )
        for kind in KINDS
    }
    return PiiDetector(export_trees(spark, model), thresholds)


def _find_accepted_candidates(
    texts: dict[int, str], detector: PiiDetector
) -> dict[int, list[tuple[float, Span]]]:
    """Return, for each text, the (margin, span) pairs of the candidates that reach their threshold."""
    accepted = {row: [] for row in texts}
    candidates = (
        (row, span)
        for row, text in texts.items()
        for span in find_candidate_spans(text)
    )
    for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
        margins = detector.trees.margins(
            np.array([extract_span_features(texts[row], span) for row, span in batch])
        )
        for (row, span), margin in zip(batch, margins, strict=True):
            if margin >= detector.thresholds[span.kind]:
                accepted[row].append((margin, span))
    return accepted


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _resolve_overlaps(
    length: int, rule_spans: list[Span], accepted: list[tuple[float, Span]]
) -> Iterator[Span]:
    """Yield the highest-scoring of overlapping candidates, skipping any that rule-based spans already fully cover."""
    rule_mask, selected_mask = np.zeros((2, length), bool)
    for span in rule_spans:
        rule_mask[span.start : span.end] = True
    for _, span in sorted(
        accepted,
        key=lambda scored: (-scored[0], scored[1].start - scored[1].end, scored[1]),
    ):
        if not selected_mask[span.start : span.end].any():
            selected_mask[span.start : span.end] = True
            if not rule_mask[span.start : span.end].all():
                yield span


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id``, the rule-based ``certain_spans``, all ``spans`` and the redacted ``text`` for each input row.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always redacted; the
    detector adds other formats and kinds. Span offsets are in code points, end exclusive, and spans are sorted by start
    and then in ``KINDS`` order. Overlapping spans are replaced by a single placeholder, such as ``[EMAIL]``.

    Null text is treated as empty. A null ``doc_id`` is passed through, duplicate rows are each redacted, other columns
    are ignored, and empty input gives no rows. There is no shuffle, and run time is linear in the text length.
    """
    schema = to_arrow_schema(StructType.fromDDL(_REDACTION_SCHEMA))

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            prefilter_mask = pc.match_substring_regex(chunk["text"], PREFILTER_PATTERN)
            texts = {
                row: chunk["text"][row].as_py()
                for row in np.flatnonzero(prefilter_mask)
            }
            rule_spans, spans = [[]] * chunk.num_rows, [[]] * chunk.num_rows
            for row, accepted in _find_accepted_candidates(texts, detector).items():
                rule_spans[row] = _sort_spans(certain_spans(texts[row]))
                spans[row] = _sort_spans(
                    [
                        *rule_spans[row],
                        *_resolve_overlaps(len(texts[row]), rule_spans[row], accepted),
                    ]
                )
            replacements = pa.array(
                [_redact_text(text, spans[row]) for row, text in texts.items()],
                pa.string(),
            )
            redacted = pc.replace_with_mask(chunk["text"], prefilter_mask, replacements)
            yield pa.record_batch(
                [chunk["doc_id"], rule_spans, spans, redacted], schema
            )

    return select_ids_and_texts(docs).mapInArrow(redact_batches, _REDACTION_SCHEMA)
