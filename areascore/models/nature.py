"""Classify records with a missing property nature as residence, vacant land or other.

Uses a naive Bayes model over a few categorical features. The model needs only counts, so training
rows are first aggregated by distinct feature combination and then fitted in one pass.
"""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.functions.dates import midnight
from areascore.functions.text import source_name_key
from areascore.runtime.scratch import materialize
from areascore.stages.sales import dwelling_type

# Class labels: residence, vacant land and other.
NATURES = ("R", "V", "3")
HASHED_FEATURES = 2**16
# Kept small because it is added to every hash bucket and would otherwise dominate rare classes.
SMOOTHING = 1e-3
LISTED_COLUMNS = (
    "property_id",
    "dealing_number",
    "download_date_time",
    "nature_of_property",
)
FEATURE_COLUMNS = (
    "primary_purpose",
    "zoning",
    "strata_lot_number",
    "property_house_number",
)
INPUT_COLUMNS = LISTED_COLUMNS + FEATURE_COLUMNS


def predict_natures(raw: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled records downloaded before ``cutoff`` and classify all other records.

    ``predicted_nature`` is null only if the training set is empty.
    """
    nature = F.col("nature_of_property")
    features = _build_features()
    is_training = nature.isin(*NATURES) & (
        F.col("download_date_time") < midnight(cutoff)
    )
    with_features = raw.withColumns(features)
    training = materialize(
        with_features.filter(is_training).groupBy(nature, *features).count()
    )
    to_predict = with_features.filter(~is_training.eqNullSafe(True))

    classes = training.agg(F.sort_array(F.collect_set(nature))).first()[0]
    if not classes:
        return to_predict.select(
            *LISTED_COLUMNS, F.lit(None).cast("string").alias("predicted_nature")
        )
    labels = F.lit(classes)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    labelled = training.withColumn("label", F.array_position(labels, nature) - 1)
    model = NaiveBayes(weightCol="count", smoothing=SMOOTHING).fit(
        hasher.transform(labelled)
    )
    predicted = F.get(labels, F.col("prediction").cast("int")).alias("predicted_nature")
    return model.transform(hasher.transform(to_predict)).select(
        *LISTED_COLUMNS, predicted
    )


def precision_and_recall(predictions: DataFrame) -> DataFrame:
    """Return one row with a precision and recall struct per class, over the labelled records."""
    actual = F.col("nature_of_property")
    predicted = F.col("predicted_nature")

    def compute_class_metrics(nature: str) -> Column:
        true_positives = F.count_if((actual == nature) & (predicted == nature))
        precision = F.try_divide(true_positives, F.count_if(predicted == nature))
        recall = F.try_divide(true_positives, F.count_if(actual == nature))
        return F.struct(precision.alias("precision"), recall.alias("recall")).alias(
            nature
        )

    return predictions.filter(actual.isin(*NATURES)).agg(
        *map(compute_class_metrics, NATURES)
    )


def _build_features() -> dict[str, Column]:
    # Zone and title type are correlated, so cross them into one feature to avoid double counting.
    return {
        "purpose": source_name_key(F.col("primary_purpose")),
        "zone_and_title": F.concat_ws(
            "/", source_name_key(F.col("zoning")), dwelling_type()
        ),
        "has_house_number": F.col("property_house_number").isNotNull(),
    }
