"""Sentiment classifier trained on labelled abstracts: logistic regression on binary bag-of-words features."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertone.functions.dates import DateLike, parse_date
from papertone.functions.text import contains_words
from papertone.operators.series import period_start
from papertone.operators.tokens import tokenize
from papertone.storage.scratch import staged

logger = logging.getLogger(__name__)

# Words are hashed into this many features, so the model does not grow with the corpus.
N_FEATURES = 1 << 18


def _fit_classifier(examples: DataFrame, max_iter: int) -> list[Transformer]:
    """Fit the pipeline stages, or return none if a class is missing. Elastic net keeps only the predictive words."""
    n_examples, n_positive = examples.agg(
        F.count("*"), F.count_if(F.col("target") > 0)
    ).first()
    if n_positive in (0, n_examples):
        return []
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", binary=True, numFeatures=N_FEATURES
    )
    regression = LogisticRegression(
        labelCol="target", regParam=0.03, elasticNetParam=0.5, maxIter=max_iter
    )
    return [
        hashing_tf,
        regression.fit(hashing_tf.transform(examples).select("features", "target")),
    ]


@dataclass(frozen=True)
class SentimentModel:
    """A trained classifier. If the training data lacked either class, it has no stages and always predicts 0.5."""

    stages: PipelineModel

    @classmethod
    def train(
        cls, labelled: DataFrame, path: str, max_iter: int = 12
    ) -> "SentimentModel":
        """Train on `abstract` and `label`, save the model to the new folder `path`, and return the reloaded model."""
        examples = tokenize(labelled.where(F.col("label").isNotNull()))
        examples = staged(
            examples.select(
                "words", (F.col("label") > 0).cast("double").alias("target")
            )
        )
        PipelineModel(_fit_classifier(examples, max_iter)).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def rate(self, tokenized: DataFrame) -> DataFrame:
        """Add `p_positive`, the probability of a positive label, predicted only from a work's `words`."""
        if not self.stages.stages:
            return tokenized.withColumn("p_positive", F.lit(0.5))
        scored = self.stages.transform(tokenized)
        return scored.select(
            *tokenized.columns,
            vector_to_array(F.col("probability"))[1].alias("p_positive"),
        )


def split_by_time(labelled: DataFrame, test_start: DateLike) -> DataFrame:
    """Add `split`. Labelled works created on or after `test_start` are held out to simulate future data."""
    in_test_period = F.col("creation_date") >= str(parse_date(test_start))
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(in_test_period, "test")
        .otherwise("train")
    )
    return labelled.withColumn("split", split)


def classify(works: DataFrame, model: SentimentModel) -> DataFrame:
    """Add `p_positive` and the most probable label as `predicted`."""
    scored = model.rate(tokenize(works)).drop("words")
    return scored.withColumn(
        "predicted", F.when(F.col("p_positive") >= 0.5, 1).otherwise(-1)
    )


def train_and_classify(
    labelled: DataFrame, test_start: DateLike, output: str
) -> DataFrame:
    """Train on older works, report accuracy on newer ones, and classify every work whose abstract contains words.

    Writes the `model` and a single-row `accuracy` table to the new folder `output`.
    """
    works = staged(
        split_by_time(labelled.where(contains_words("abstract")), test_start)
    )
    predictions = classify(
        works,
        SentimentModel.train(works.where(F.col("split") == "train"), f"{output}/model"),
    )
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    test_predictions = predictions.where(F.col("split") == "test")
    metrics = test_predictions.agg(
        F.count("*").alias("n_test"), F.avg(is_correct).alias("accuracy")
    )
    metrics.write.parquet(f"{output}/accuracy")
    logger.info(
        "sentiment classifier: %s",
        works.sparkSession.read.parquet(f"{output}/accuracy").first(),
    )
    return predictions.select("doi", "split", "label", "p_positive", "predicted")


def compute_monthly_ratings(matches: DataFrame, model: SentimentModel) -> DataFrame:
    """Aggregate matching works by month: work count, mean label and mean predicted sentiment from -1 to 1."""
    return (
        model.rate(matches)
        .groupBy(period_start("month").alias("creation_month"))
        .agg(
            F.count("*").alias("n_works"),
            F.avg("label").alias("label_mean"),
            F.avg(2 * F.col("p_positive") - 1).alias("sentiment"),
        )
    )
