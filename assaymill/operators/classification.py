"""Binary classification probabilities from MLlib's distributed logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.functions.columns import named, quoted
from assaymill.operators.joins import Lookup
from assaymill.sources.workspace import checkpoint_with_metrics

# Pseudo-count that smooths each category's positive rate towards the overall rate.
_PRIOR_SAMPLE_SIZE = 20
# Bounds on the coefficient of the target-encoded category. Without them, the model would overfit rare categories.
_CATEGORY_WEIGHT = (0.0, 2.0)
# Must be finite: MLlib multiplies each bound by its feature's standard deviation, which may be 0.
_UNBOUNDED = 1e30


def with_probability(
    df: DataFrame,
    name: str,
    label: str,
    numbers: Sequence[str],
    category: str | None = None,
    penalty: float = 0.0,
    greatest_weight: float = _UNBOUNDED,
) -> DataFrame:
    """Train on rows where the SQL condition ``label`` is not null, and add each row's probability as ``name``.

    The features are the finite ``numbers`` columns, with coefficients capped at ``greatest_weight``, and the
    string column ``category``, target-encoded by exact value as a log odds ratio. The encodings stay in a table,
    so any cardinality is supported, and unseen categories have no effect. ``penalty`` is the L2 regularization
    strength. If only one class is present, the probability is the positive rate; with no labels it is null.
    """
    features, bounds = [quoted(column) for column in numbers], [
        (-_UNBOUNDED, greatest_weight)
    ] * len(numbers)
    rows = df.selectExpr("*", f"{quoted(category) if category else 0} AS _category")
    # Aggregate identical examples into weighted rows, so each optimizer iteration scans less data.
    labelled = rows.filter(f"({label}) IS NOT NULL").groupBy(
        *features, "_category", *named(label=f"double({label})")
    )
    examples, metrics = checkpoint_with_metrics(
        labelled.count(), share="sum(label * count) / sum(count)"
    )
    if (base_rate := metrics["share"]) in (None, 0.0, 1.0):
        return df.withColumn(name, F.lit(base_rate).cast("double"))

    if category:
        positives = f"sum(label * count) / {base_rate!r}D"
        negatives = f"sum((1 - label) * count) / {1 - base_rate!r}D"
        log_ratio = named(
            _effect=f"ln(({positives} + {_PRIOR_SAMPLE_SIZE}) / ({negatives} + {_PRIOR_SAMPLE_SIZE}))"
        )
        encodings = Lookup(examples.groupBy("_category").agg(*log_ratio), ["_category"])
        examples = encodings.join(examples)
        rows = encodings.join(rows, "left").fillna({"_effect": 0.0})
        features, bounds = [*features, "_effect"], [*bounds, _CATEGORY_WEIGHT]
    regression = LogisticRegression(weightCol="count", regParam=penalty)
    if category or greatest_weight < _UNBOUNDED:
        lower, upper = (
            Matrices.dense(1, len(features), limits) for limits in zip(*bounds)
        )
        regression.setLowerBoundsOnCoefficients(lower).setUpperBoundsOnCoefficients(
            upper
        )
    model = regression.fit(
        examples.select(
            array_to_vector(F.array(*features)).alias("features"), "label", "count"
        )
    )

    # Score with SQL arithmetic, which runs in generated code and avoids building a vector per row.
    terms = (
        f"{weight!r}D * {feature}"
        for weight, feature in zip(model.coefficients.toArray().tolist(), features)
    )
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return rows.withColumn(name, F.expr(f"1 / (1 + exp(-({log_odds})))")).drop(
        "_category", "_effect"
    )
