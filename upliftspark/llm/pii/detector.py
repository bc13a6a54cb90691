"""Boosted tree classifier for candidate PII spans.

The trees are fitted with MLlib on a bounded sample and compiled to one SQL expression, so candidate
generation, scoring, filtering and redaction run as a single projection over the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from upliftspark.config import TrainingSettings
from upliftspark.errors import InputError
from upliftspark.functions.numeric import sigmoid
from upliftspark.functions.sql import (
    aggregate,
    array,
    literal,
    project,
    struct,
    with_columns,
)
from upliftspark.llm.expressions import let, replace_spans, prefix_maxima
from upliftspark.llm.pii.candidates import (
    CERTAIN_GENERATORS,
    FEATURES,
    PII_KINDS,
    AMBIGUOUS_GENERATORS,
    span_features_sql,
    span_kind_sql,
    candidate_spans_sql,
)
from upliftspark.llm.pii.examples import generate_synthetic_examples
from upliftspark.models.boosting import fit_boosted_trees
from upliftspark.models.ensemble import Leaf, TreeEnsemble
from upliftspark.runtime import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 20


@dataclass(frozen=True)
class DetectorSettings:
    """Training settings. Up to roughly ``max_texts`` labelled texts are used, with 25% held out.

    The holdout set is used to calibrate scores and select the threshold with the best F-score for
    each kind, weighting recall ``recall_weight`` times as much as precision.
    """

    max_texts: int = 100_000
    recall_weight: float = 2.0
    boosting: TrainingSettings = TrainingSettings(
        trees=16, max_depth=5, learning_rate=0.3, min_child_weight=1.0, fit_tasks=1
    )


@dataclass(frozen=True)
class Detector:
    """A tree ensemble with Platt scaling coefficients and a decision threshold per PII kind."""

    trees: TreeEnsemble
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self) -> str:
        """Build SQL for the probability that ``candidate`` is PII, given its features."""
        return _platt_scale_sql(self.trees.log_odds(), self.slope, self.intercept)


@lru_cache(maxsize=1)
def default_detector(spark: SparkSession) -> Detector:
    """Return a detector fitted on synthetic examples, cached because it is corpus-independent."""
    return fit_detector(generate_synthetic_examples(spark))


def fit_detector(
    labelled: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> Detector:
    """Fit a detector on rows of ``text`` and PII ``spans`` (``start`` and ``end`` offsets).

    A candidate is positive if it lies within a labelled span. Null ``spans`` are treated as empty.
    The training and holdout sets must each yield both positive and negative candidates.
    """
    sample_hash = f"pmod(xxhash64('sample', text), {max(labelled.count(), 1)})"
    sample = (
        labelled.select("text", "spans")
        .filter(f"{sample_hash} < {settings.max_texts}")
        .distinct()
    )
    candidates = materialize(sample).selectExpr(
        "*",
        f"explode({span_features_sql('text', candidate_spans_sql('text', AMBIGUOUS_GENERATORS))}) AS candidate",
    )
    is_contained = (
        "known.start <= candidate.span.start AND candidate.span.end <= known.end"
    )
    candidates = project(
        candidates,
        "candidate",
        key="xxhash64(text, candidate.span)",
        is_right=f"INT(nvl(exists(spans, known -> {is_contained}), FALSE))",
        held_out="pmod(xxhash64(text), 4) = 0",
    )
    candidates = materialize(candidates)
    if candidates.select("is_right", "held_out").distinct().count() < 4:
        raise InputError(
            "Fitting a detector needs more texts with right and wrong proposals"
        )

    model = fit_boosted_trees(
        candidates.filter("NOT held_out").select(
            "candidate.features.*", "key", "is_right"
        ),
        list(FEATURES),
        positive_weight=1.0,
        settings=settings.boosting,
        label="is_right",
        key="key",
    )
    trees = _bind_candidate_inputs(model.to_ensemble(labelled.sparkSession))
    return _calibrate_detector(
        trees, candidates.filter("held_out"), settings.recall_weight
    )


def find_personal_data(
    docs: DataFrame, detector: Detector, text: str = "text"
) -> DataFrame:
    """Add a ``pii_spans`` array with ``kind``, ``start``, ``end``, ``score`` and ``certain`` fields.

    Offsets are 0-based code point positions with an exclusive end. Spans are sorted by start, then
    kind. All ``certain`` spans are returned, even if they overlap. An ambiguous candidate is included
    if it meets its kind's threshold and no other span contains it. Null and empty texts have no
    spans, and long texts are not truncated. Rows are processed independently, so duplicates are
    preserved and empty input stays empty. An existing ``pii_spans`` column is overwritten.
    """
    return docs.withColumn(
        "pii_spans", expr(let(_pii_spans_sql("doc", detector), doc=f"`{text}`"))
    )


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, leaving the rest unchanged.

    Overlapping spans are replaced together. Null texts stay null.
    """
    redacted = replace_spans(
        "doc", _pii_spans_sql("doc", detector), "concat('[', upper(span.kind), ']')"
    )
    return docs.withColumn(text, expr(let(redacted, doc=f"STRING(`{text}`)")))


def _bind_candidate_inputs(trees: TreeEnsemble) -> TreeEnsemble:
    """Return a copy of the ensemble that reads its features from the ``candidate`` struct."""

    def qualify_feature(name: str) -> str:
        return f"candidate.features.{name}"

    def rebind_leaf(leaf: Leaf) -> Leaf:
        return Leaf(
            tuple(s._replace(feature=qualify_feature(s.feature)) for s in leaf.path),
            leaf.value,
        )

    leaves = {
        tree_id: list(map(rebind_leaf, tree)) for tree_id, tree in trees.trees.items()
    }
    return TreeEnsemble(leaves, list(map(qualify_feature, trees.inputs)))


def _platt_scale_sql(log_odds: str, slope: float, intercept: float) -> str:
    return sigmoid(f"{literal(slope)} * {log_odds} + {literal(intercept)}")


def _calibrate_detector(
    trees: TreeEnsemble, held_out: DataFrame, recall_weight: float
) -> Detector:
    """Fit Platt scaling and select the best threshold per kind, breaking ties toward 0.5."""
    scored = materialize(
        project(
            held_out,
            "is_right",
            kind=span_kind_sql("candidate.span"),
            log_odds=trees.log_odds(),
        )
    )
    calibrator = LogisticRegression(labelCol="is_right", regParam=1e-3, tol=1e-3).fit(
        scored.withColumn("features", array_to_vector(F.array("log_odds")))
    )
    slope = float(calibrator.coefficients[0])
    intercept = float(calibrator.intercept)

    threshold_grid = array(
        literal(step / THRESHOLD_STEPS) for step in range(1, THRESHOLD_STEPS)
    )
    with_thresholds = with_columns(scored, threshold=f"explode({threshold_grid})")
    meets_threshold = f"{_platt_scale_sql('log_odds', slope, intercept)} >= threshold"
    f_score = f"""try_divide(
        count_if({meets_threshold} AND is_right = 1),
        {literal(recall_weight**2)} * sum(is_right) + count_if({meets_threshold}))"""
    sort_key = (
        f"struct(nvl(f_score, 1), -abs(threshold - {DEFAULT_THRESHOLD}), -threshold)"
    )
    f_scores = aggregate(with_thresholds, "kind", "threshold", f_score=f_score)
    best_thresholds = aggregate(f_scores, "kind", best=f"max_by(threshold, {sort_key})")
    return Detector(trees, slope, intercept, dict(best_thresholds.collect()))


def _pii_spans_sql(text: str, detector: Detector) -> str:
    def sortable_span_sql(span: str, score: str) -> str:
        """Build a struct that sorts each span before any spans it contains."""
        return struct(
            start=f"{span}.start",
            longer_first=f"-{span}.end",
            kind_no=f"{span}.kind_no",
            end=f"{span}.end",
            score=score,
        )

    thresholds = array(
        literal(detector.thresholds.get(kind, DEFAULT_THRESHOLD)) for kind in PII_KINDS
    )
    is_certain = f"s.kind_no < {len(CERTAIN_GENERATORS)}"
    ambiguous_candidates = span_features_sql(
        text, f"filter(proposed, s -> NOT {is_certain})"
    )
    scored_span = sortable_span_sql("candidate.span", detector.probability())
    scored_spans = f"transform({ambiguous_candidates}, candidate -> {scored_span})"
    accepted_spans = f"""concat(
        transform(filter(proposed, s -> {is_certain}), s -> {sortable_span_sql("s", "1D")}),
        filter({scored_spans}, s -> s.score >= {thresholds}[s.kind_no]))"""
    filtered_spans = f"filter(chosen, (s, i) -> {is_certain} OR s.end > reach[i])"
    sort_key = struct(
        start="s.start", kind_no="s.kind_no", end="s.end", score="s.score"
    )
    sorted_spans = f"sort_array(transform({filtered_spans}, s -> {sort_key}))"
    span = struct(
        kind=span_kind_sql("s"),
        start="s.start",
        end="s.end",
        score="s.score",
        certain=is_certain,
    )
    return let(
        f"transform({sorted_spans}, s -> {span})",
        proposed=candidate_spans_sql(
            text, (*CERTAIN_GENERATORS, *AMBIGUOUS_GENERATORS)
        ),
        chosen=f"sort_array({accepted_spans})",
        reach=prefix_maxima("chosen.end"),
    )
