"""Ridge regression on binary bag-of-words features. Weights are stored in a table to support any vocabulary size."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit

from tallygrid.functions.numeric import total
from tallygrid.operators.skew import join_lookup
from tallygrid.scratch import materialize


def fit_word_weights(
    examples: DataFrame,
    key: str,
    l2_penalty: float = 1.0,
    tolerance: float = 0.01,
    max_iterations: int = 30,
) -> DataFrame:
    """Fit a ``weight`` per ``word`` so that the sum over an example's distinct ``words`` approximates its ``label``.

    Solves the normal equations by conjugate gradient, preconditioned by word frequency, until the
    residual norm falls to ``tolerance`` times its initial value. Each iteration makes one pass over the
    examples and collects only four scalars to the driver. ``l2_penalty`` counts as that many
    examples, so it shrinks the weights of rare words and barely affects common ones.
    """
    occurrences = examples.select(key, "label", explode("words").alias("word"))
    model = occurrences.groupBy("word").agg(
        (count("*") + l2_penalty).alias("scale"), F.sum("label").alias("residual")
    )
    scale, weight, residual, direction, matvec = map(
        col, ("scale", "weight", "residual", "direction", "effect")
    )
    model = materialize(
        model.withColumns({"weight": lit(0.0), "direction": residual / scale}),
        "word-weights",
    )

    threshold = None
    for _ in range(max_iterations):
        model, (curvature, norm_sq, cross_term, matvec_norm_sq) = (
            _materialize_with_totals(
                _with_matrix_vector_product(model, occurrences, key, l2_penalty),
                direction * matvec,
                residual * residual / scale,
                residual * matvec / scale,
                matvec * matvec / scale,
            )
        )
        if not curvature:
            break
        step_size = norm_sq / curvature
        threshold = threshold or tolerance**2 * norm_sq
        next_norm_sq = (
            norm_sq - 2 * step_size * cross_term + step_size**2 * matvec_norm_sq
        )
        model = model.withColumns(
            {
                "weight": weight + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        model = model.withColumn(
            "direction", residual / scale + next_norm_sq / norm_sq * direction
        ).drop("effect")
        if next_norm_sq <= threshold:
            break
    return model.select("word", "weight")


def _with_matrix_vector_product(
    model: DataFrame, occurrences: DataFrame, key: str, l2_penalty: float
) -> DataFrame:
    """Add ``effect``, the product of the regularized Gram matrix and the current search direction."""
    joined = join_lookup(occurrences, model.select("word", "direction"), ["word"])
    deltas = joined.groupBy(key).agg(
        F.sum("direction").alias("change"), collect_list("word").alias("words")
    )
    matvec = (
        deltas.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(F.sum("change").alias("effect"))
    )
    return model.join(matvec, "word").withColumn(
        "effect", col("effect") + l2_penalty * col("direction")
    )


def _materialize_with_totals(
    model: DataFrame, *values: Column
) -> tuple[DataFrame, list[float]]:
    """Materialize the model and sum each of ``values`` in the same pass."""
    observation = Observation()
    names = [f"total_{i}" for i in range(len(values))]
    observed = model.observe(
        observation, *(total(value).alias(name) for value, name in zip(values, names))
    )
    return materialize(observed, "word-weights"), [
        observation.get[name] for name in names
    ]
