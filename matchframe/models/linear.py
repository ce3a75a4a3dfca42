"""Linear models on the classifier's features, predicting three-way results and goals per side."""

import datetime as dt
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, greatest, lit, when

from matchframe.functions.results import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    RESULTS,
    SIDES,
    has_result,
)
from matchframe.models.dataset import (
    TEST_START,
    Encoding,
    split_by_date,
    materialize_features,
)
from matchframe.operators.features import FeatureTable
from matchframe.session import configured, run_concurrently
from matchframe.sources.tables import small_table

# L2 penalty on standardised coefficients. Regularisation is needed because features are collinear.
RIDGE_PENALTY = 0.05
# The optimiser stops when the relative decrease in loss falls below this tolerance.
LOSS_TOLERANCE = 1e-4
# Cached vectors are many times larger than their Parquet rows, so tasks are sized by row count.
MAX_TASK_ROWS = 200_000

_THREE_WAY_SCHEMA = "match_id bigint, ftr string, pred string, p_home double, p_draw double, p_away double"
_GOALS_SCHEMA = "match_id bigint, fthg int, ftag int, expected_home_goals double, expected_away_goals double"


def predict_three_way(
    table: FeatureTable, test_start: dt.date = TEST_START
) -> DataFrame:
    """Predict test set home, draw and away probabilities with multinomial logistic regression."""
    spark = table.rows.sparkSession
    with configured(spark, "spark.sql.files.maxRecordsPerFile", MAX_TASK_ROWS):
        train_df, test_df = split_by_date(
            materialize_features(table, has_result()).rows, test_start
        )
    if train_df.select("ftr").distinct().count() < len(RESULTS):
        return small_table(spark, _THREE_WAY_SCHEMA)
    feature_vector = Encoding.learn(train_df, table.names).vector()
    label = (array_position(lit(list(RESULTS)), col("ftr")) - 1).alias("label")
    estimator = LogisticRegression(
        family="multinomial", regParam=RIDGE_PENALTY, tol=LOSS_TOLERANCE
    )
    # Set the open cost to the maximum partition size so Spark never packs files into one partition.
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with configured(spark, "spark.sql.files.openCostInBytes", max_partition_bytes):
        model = estimator.fit(train_df.select(feature_vector, label))

    p_home, p_draw, p_away = (
        vector_to_array("probability")[index] for index in range(3)
    )
    predicted_result = (
        when(p_home >= greatest(p_draw, p_away), HOME_WIN)
        .when(p_draw >= p_away, DRAW)
        .otherwise(AWAY_WIN)
    )
    return model.transform(test_df.select("match_id", "ftr", feature_vector)).select(
        "match_id",
        "ftr",
        predicted_result.alias("pred"),
        p_home.alias("p_home"),
        p_draw.alias("p_draw"),
        p_away.alias("p_away"),
    )


def predict_goals(table: FeatureTable, test_start: dt.date = TEST_START) -> DataFrame:
    """Predict each side's expected goals on the test set with ridge regression, clipped at 0."""
    has_score = (col("fthg") >= 0) & (col("ftag") >= 0)
    train_df, test_df = split_by_date(
        materialize_features(table, has_score, "fthg", "ftag").rows, test_start
    )
    spark = train_df.sparkSession
    encoding = Encoding.learn(train_df, table.names)
    if not encoding.leagues:
        return small_table(spark, _GOALS_SCHEMA)
    input_cols = ["match_id", "fthg", "ftag", encoding.vector()]
    targets = {f"expected_{side.venue}_goals": side.goals_for for side in SIDES}
    estimators = [
        LinearRegression(
            labelCol=label_col, predictionCol=prediction_col, regParam=RIDGE_PENALTY
        )
        for prediction_col, label_col in targets.items()
    ]
    examples = train_df.select(*input_cols)
    predictions = test_df.select(*input_cols)
    for model in run_concurrently(
        spark, [partial(estimator.fit, examples) for estimator in estimators]
    ):
        predictions = model.transform(predictions)
    clipped = {
        prediction_col: greatest(prediction_col, lit(0.0)) for prediction_col in targets
    }
    return predictions.withColumns(clipped).drop("features")
