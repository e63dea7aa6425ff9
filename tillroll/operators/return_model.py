"""Which customers will buy again next month: a logistic regression.

Every customer-month with a purchase becomes one example.  Its features
describe the customer's history up to and including that month, computed
with windows over the customer's own months (at most one row per month, so
no window is large); its label says whether the customer buys in the next
calendar month.  Months whose next month lies beyond the data have no label
yet: those are the months to score.

The model is Spark ML's logistic regression, trained on all labelled months
but the last, which is held out to measure accuracy; the fitted model then
scores the customers of the latest month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, month_start_text, next_month

FEATURES = [
    "purchases",
    "spend",
    "active_months",
    "tenure_months",
    "gap_months",
    "purchases_last_3",
    "active_last_3",
    "month_of_year",
]


def monthly_examples(tx: DataFrame) -> DataFrame:
    """One row per known customer and month with features and label.

    ``label`` is 1.0 when the customer buys in the next calendar month, 0.0
    when not, and null when the next month is past the end of the data.
    """
    known = tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    months = known.groupBy("customer_id", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).cast("double").alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("spend"),
    )
    # The last month of the data is one scalar; it marks the unlabelled months.
    last_month = known.agg(F.max(month_start("transaction_date"))).first()[0]
    history = Window.partitionBy("customer_id").orderBy("month")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The three calendar months ending with this one, by month number.
    index = F.year("month") * 12 + F.month("month")
    recent = Window.partitionBy("customer_id").orderBy(index).rangeBetween(-2, 0)
    examples = (
        months.withColumn("following", F.lead("month").over(history))
        .withColumn("previous", F.lag("month").over(history))
        .withColumn("active_months", F.count(F.lit(1)).over(so_far).cast("double"))
        .withColumn("first_month", F.min("month").over(so_far))
        .withColumn("tenure_months", F.months_between("month", "first_month").cast("double"))
        .withColumn("gap_months", F.coalesce(F.months_between("month", "previous"), F.lit(0.0)).cast("double"))
        .withColumn("purchases_last_3", F.sum("purchases").over(recent))
        .withColumn("active_last_3", F.count(F.lit(1)).over(recent).cast("double"))
        .withColumn("month_of_year", F.month("month").cast("double"))
    )
    label = (
        F.when(F.lit(last_month).isNull() | (F.col("month") >= F.lit(last_month)), F.lit(None).cast("double"))
        .when(F.col("following") == next_month("month"), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return examples.withColumn("label", label).select("customer_id", "month", *FEATURES, "label")


def model_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    regression = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, regression])


@dataclass
class ReturnModel:
    model: PipelineModel
    holdout_month: object
    holdout_auc: float
    holdout_accuracy: float
    holdout_base_rate: float


def train(examples: DataFrame) -> ReturnModel:
    """Fit on labelled months before the last labelled one; measure on that one."""
    labelled = examples.filter(F.col("label").isNotNull())
    holdout_month = labelled.agg(F.max("month")).first()[0]
    train_set = labelled.filter(F.col("month") < F.lit(holdout_month))
    test_set = labelled.filter(F.col("month") == F.lit(holdout_month))
    model = model_pipeline().fit(train_set)
    scored = model.transform(test_set)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("base_rate"),
    ).first()
    return ReturnModel(model, holdout_month, auc, stats.accuracy, stats.base_rate)


def score_latest(fitted: ReturnModel, examples: DataFrame) -> DataFrame:
    """Scores for the customers of the latest month: the probability that
    they buy next month."""
    current = examples.filter(F.col("label").isNull())
    scored = fitted.model.transform(current)
    return scored.select(
        "customer_id",
        month_start_text("month").alias("month"),
        vector_to_array("probability")[1].alias("return_probability"),
        (F.col("prediction") == 1.0).alias("predicted_return"),
        F.lit(float(fitted.holdout_auc)).alias("holdout_auc"),
        F.lit(float(fitted.holdout_accuracy)).alias("holdout_accuracy"),
    )


def next_month_return_scores(examples: DataFrame) -> DataFrame:
    """Train on past months and score the latest month's customers.

    ``examples`` should be a stored table (see ``monthly_examples``): the
    optimizer reads it many times.
    """
    return score_latest(train(examples), examples)
