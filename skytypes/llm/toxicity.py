"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text
(:mod:`~skytypes.llm.compression`). Every window of a document is compressed with both. The toxic
dictionary's largest byte savings are the features (*evidence*) for a logistic regression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, octet_length, xxhash64

from skytypes.frames import create_local_dataframe
from skytypes.functions.sqltext import quoted
from skytypes.llm.compression import MarginScorer, train_dictionaries
from skytypes.llm.tasks import select_id_and_text, cache_per_worker, text_or_empty
from skytypes.operators.lookup import join_lookup
from skytypes.reporting import report
from skytypes.storage.workspace import snapshot

# Prior for the logistic regression: the intercept, then log-odds per byte of margin.
_PRIOR_COEFFICIENTS = (-5.0, 0.8, 0.5)
_CALIBRATION_STEPS = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and non-toxic dictionaries, and the logistic calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    curve: tuple[float, ...]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 10_000,
    sample_bytes: int = 12 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train the dictionaries on a sample of whole texts, and calibrate on the labelled rows.

    The sample is capped at ``sample_rows`` and ``sample_bytes`` per class. Dictionaries overfit
    their training examples, so calibration uses separate dictionaries that are trained on two
    thirds of the sample and applied to all other labelled texts.

    ``labels`` marks ids as toxic (1) or non-toxic (0). Other labels, null ids and null or empty
    texts are ignored. Duplicate texts count as one example, which is toxic if any copy is labelled
    toxic. Without toxic examples, the model classifies nothing as toxic.
    """
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "draw", xxhash64("text")
    )
    doc_labels = labels.select(
        col(quoted(id_column)).cast("long").alias("doc_id"),
        col(quoted(label_column)).cast("int").alias("label"),
    )
    examples = snapshot(
        texts.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(doc_labels.filter("label IN (0, 1)").distinct(), "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    ).filter("size > 0")
    sample = _bounded_sample(texts, examples, sample_rows, sample_bytes)
    train_rows = [row for index, row in enumerate(sample) if index % 3]
    coefficients = _fit_calibration_curve(
        _collect_evidence_counts(texts, examples, train_rows)
    )
    toxic_count = sum(row.label for row in sample)
    report(
        toxic_examples=toxic_count,
        ordinary_examples=len(sample) - toxic_count,
        curve=coefficients,
    )
    return ToxicityModel(_train_sample_dictionaries(sample), coefficients)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 that depends only on the row's full text.

    A long text doesn't dilute a toxic passage. Null or empty text is scored as having no evidence.
    No shuffle is needed. All rows and columns are preserved, except that an existing ``toxicity``
    column is overwritten.
    """
    evidence = _evidence_column(
        docs.sparkSession, model.dictionaries, text_or_empty(text_column)
    )
    intercept, *slopes = model.curve
    log_odds = intercept + sum(
        slope * evidence[index] for index, slope in enumerate(slopes)
    )
    return docs.withColumn("toxicity", 1 / (1 + exp(-log_odds)))


def _bounded_sample(
    texts: DataFrame, examples: DataFrame, max_rows: int, max_bytes: int
) -> list[Row]:
    """Collect a sample of examples with their texts, ordered by label and then by text hash.
    Size limits are applied before any text is collected."""
    selected = []
    for label in (0, 1):
        remaining_bytes = max_bytes
        for row in (
            examples.filter(col("label") == label)
            .orderBy("draw")
            .limit(max_rows)
            .collect()
        ):
            if row["size"] <= remaining_bytes:
                remaining_bytes -= row["size"]
                selected.append((row.doc_id, row.draw, label))
    selected_df = create_local_dataframe(
        texts.sparkSession, selected, "doc_id long, draw long, label int"
    )
    sample = texts.join(broadcast(selected_df), ["doc_id", "draw"]).distinct().collect()
    return sorted(sample, key=lambda row: (row.label, row.draw))


def _train_sample_dictionaries(sample: Sequence[Row]) -> tuple[bytes, bytes]:
    toxic, non_toxic = (
        [row.text for row in sample if row.label == label] for label in (1, 0)
    )
    return train_dictionaries(toxic, non_toxic)


def _evidence_column(
    spark: SparkSession, dictionaries: tuple[bytes, bytes], text: Column
) -> Column:
    get_scorer = cache_per_worker(spark, MarginScorer, *dictionaries)

    @arrow_udf("array<int>")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_scorer().evidence(value.as_py()) for value in texts],
            pa.list_(pa.int32()),
        )

    return evidence(text)


def _collect_evidence_counts(
    texts: DataFrame, examples: DataFrame, train_rows: Sequence[Row]
) -> list[Row]:
    """Count held-out examples by label and evidence, using dictionaries trained on ``train_rows``.

    A margin can't exceed the small window size, which bounds the number of collected rows.
    """
    spark = texts.sparkSession
    train_hashes = create_local_dataframe(
        spark, [(row.draw,) for row in train_rows], "draw long"
    )
    holdout = examples.join(broadcast(train_hashes), "draw", "left_anti")
    return (
        join_lookup(
            texts,
            holdout.selectExpr("doc_id", "draw AS labelled_draw", "label"),
            "doc_id",
        )
        .filter("draw = labelled_draw")
        .groupBy(
            "label",
            _evidence_column(
                spark, _train_sample_dictionaries(train_rows), col("text")
            ),
        )
        .count()
        .collect()
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_calibration_curve(rows: Sequence[Row]) -> tuple[float, ...]:
    """Fit a logistic regression to (label, evidence, count) rows, regularized towards the prior.

    Updates use a fixed upper bound on the Hessian, so they never overshoot.
    """
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    flat_rows = [
        (label, count, 1, *evidence) for label, evidence, count in sorted(rows)
    ]
    matrix = np.array(flat_rows, float).reshape(-1, len(prior) + 2)
    labels = matrix[:, 0]
    counts = matrix[:, 1]
    features = matrix[:, 2:]
    inverse_hessian_bound = np.linalg.inv(
        features.T * counts @ features / 4 + np.eye(len(prior))
    )
    for _ in range(_CALIBRATION_STEPS):
        residuals = counts * (labels - _logistic(features @ coefficients))
        coefficients += inverse_hessian_bound @ (
            features.T @ residuals + prior - coefficients
        )
    return tuple(coefficients.tolist())
