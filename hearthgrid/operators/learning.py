"""Lightweight, robust models over listing columns. Each needs only a few passes over its training data.

The prediction functions take a DataFrame with a boolean column `trains`, fit on the rows where it is true, and return
every row with a `prediction`. Labels of other rows are never read. Without training data, the prediction is null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    concat_ws,
    count,
    exp,
    floor,
    get,
    greatest,
    lit,
    ln,
    lower,
    regexp_extract_all,
    trim,
    upper,
    when,
    zeroifnull,
)

from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.functions.text import ascii_upper
from hearthgrid.operators.joins import Lookup
from hearthgrid.scratch import StagedResult, stage

# Grid resolutions, in cells per degree, at which location effects on price are estimated.
TOWN, NEIGHBOURHOOD = 4, 32
# Shrinks a cell's effect towards the coarser estimate, equivalent to adding this many listings with zero residual.
LOCATION_PRIOR = 3
# Labels whose log-scale residual exceeds this (a factor of three) are treated as data entry errors.
OUTLIER_THRESHOLD = 1.1


@dataclass(frozen=True, eq=False)
class Features:
    """Specification of a model's numeric, categorical and text features.

    Each categorical value and each word of the text is hashed into one of `slots` buckets, so the model stays
    small regardless of cardinality. Each numeric feature also gets a missing-value indicator.
    """

    numbers: Sequence[Column] = ()
    categories: Sequence[Column | str] = ()
    text: str | None = None
    slots: int = 512

    def added_to(self, df: DataFrame) -> DataFrame:
        """Add the vector column `features`."""
        numeric_cols = {
            f"_number_{i}": coalesce(col, lit(0.0))
            for i, col in enumerate(self.numbers)
        }
        tokenized = df.withColumns({"_tokens": self._tokens(), **numeric_cols})
        hashed = HashingTF(
            inputCol="_tokens", outputCol="_hashed", numFeatures=self.slots
        ).transform(tokenized)
        assembled = VectorAssembler(
            inputCols=[*numeric_cols, "_hashed"], outputCol="features"
        ).transform(hashed)
        # VectorAssembler names every slot in the metadata. Keep only the vector size to reduce task size.
        metadata = {"ml_attr": {"num_attrs": len(numeric_cols) + self.slots}}
        return assembled.select(*df.columns, "features").withMetadata(
            "features", metadata
        )

    def _tokens(self) -> Column:
        categorical_cols = [
            F.col(col) if isinstance(col, str) else col for col in self.categories
        ]
        categorical_cols += [col.isNull() for col in self.numbers]
        normalized_cols = [
            ascii_upper(trim(col.cast("string"))) for col in categorical_cols
        ]
        tokens = array(
            *[
                concat_ws("=", lit(f"#{i}"), col)
                for i, col in enumerate(normalized_cols)
            ]
        )
        if self.text is None:
            return tokens
        casefolded = lower(upper(coalesce(self.text, lit(""))))
        return concat(
            tokens, array_distinct(regexp_extract_all(casefolded, lit(r"\p{L}+"), 0))
        )


def log_ratio(column: str, typical: float, least: float, most: float) -> Column:
    """Return ln(column / typical) for a positive column, or null for values outside [least, most]."""
    value = F.col(column)
    return when(value.between(least, most), ln(value / typical))


def _encode(df: DataFrame, target: Column, features: Features) -> StagedResult:
    """Stage the rows with `features` and `_target` columns, recording the target's min and max as metrics."""
    encoded = features.added_to(df).withColumn(
        "_target", when(F.col("trains"), target.cast("double"))
    )
    return stage(encoded, least=F.min("_target"), most=F.max("_target"))


def predict_amount(
    df: DataFrame,
    label_col: str,
    features: Features,
    place_scales: Sequence[int] = (TOWN, NEIGHBOURHOOD),
) -> DataFrame:
    """Predict a positive amount, such as a price, from features and location effects.

    A ridge regression on the log of the label is fitted twice, the second time with gross outliers down-weighted.
    Its residuals are averaged by grid cell, so the model scales with the area covered and needs no list of towns.
    Predictions are clipped to the range of the training labels.
    """
    encoded = _encode(df, ln(label_col), features)
    min_target = encoded.metrics["least"]
    max_target = encoded.metrics["most"]
    if min_target is None:
        return df.withColumn("prediction", lit(None).cast("double"))

    residual = F.col("_target") - F.col("prediction")
    is_inlier = F.abs(residual) < OUTLIER_THRESHOLD
    training = encoded.rows.filter("trains")
    ridge = LinearRegression(labelCol="_target", solver="normal", regParam=0.002)
    weighted = (
        ridge.fit(training)
        .transform(training)
        .withColumn("_weight", when(is_inlier, 1.0).otherwise(1e-6))
    )
    predictions = (
        ridge.setWeightCol("_weight")
        .fit(weighted.drop("prediction"))
        .transform(encoded.rows)
        .drop("features")
    )

    for scale in place_scales:
        cell_cols = {
            f"_cell_{axis}": floor(F.col(axis) * scale) for axis in POINT_COLUMNS
        }
        gridded = predictions.withColumns(cell_cols)
        cell_effect = F.sum(residual) / (count("*") + LOCATION_PRIOR)
        effect_lookup = Lookup.of(
            gridded.filter(is_inlier)
            .groupBy(*cell_cols)
            .agg(cell_effect.alias("_level"))
        )
        adjusted = F.col("prediction") + zeroifnull("_level")
        predictions = (
            effect_lookup.join(gridded, list(cell_cols), "left")
            .withColumn("prediction", adjusted)
            .drop("_level")
        )

    # Round the log prediction to four decimals to mask nondeterministic floating-point summation order.
    amount = exp(
        F.least(greatest(F.round("prediction", 4), lit(min_target)), lit(max_target))
    )
    return predictions.select(*df.columns, F.round(amount, 2).alias("prediction"))


def predict_class(
    df: DataFrame, label_col: str, classes: Sequence[str], features: Features
) -> DataFrame:
    """Predict a string label from a small set of classes using logistic regression."""
    class_names = lit(list(classes))
    encoded = _encode(df, array_position(class_names, F.col(label_col)) - 1, features)
    if encoded.metrics["least"] == encoded.metrics["most"]:
        predictions = encoded.rows.withColumn(
            "prediction", lit(encoded.metrics["least"])
        )
    else:
        classifier = LogisticRegression(
            labelCol="_target", regParam=0.01, maxIter=25, tol=1e-4
        )
        # Declaring the class count keeps the model's shape the same when some classes have no training examples.
        labelled = encoded.rows.withMetadata(
            "_target", {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        )
        predictions = classifier.fit(labelled.filter("trains")).transform(labelled)
    return predictions.select(
        *df.columns,
        get(class_names, F.col("prediction").cast("int")).alias("prediction"),
    )


def predict_probability(df: DataFrame, label_col: str, features: Features) -> DataFrame:
    """Predict the probability that a boolean label is true."""
    encoded = _encode(df, F.col(label_col), features)
    if encoded.metrics["least"] == encoded.metrics["most"]:
        return df.withColumn("prediction", lit(encoded.metrics["least"]).cast("double"))
    logit = GeneralizedLinearRegression(
        labelCol="_target", family="binomial", regParam=0.01, maxIter=10, tol=0.01
    )
    predictions = logit.fit(encoded.rows.filter("trains")).transform(encoded.rows)
    return predictions.select(*df.columns, F.round("prediction", 6).alias("prediction"))
