"""Topic clustering with spherical k-means on the abstracts' TF-IDF vectors."""

from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertone.operators.clouds import word_weights
from papertone.operators.ranking import top_per_group
from papertone.operators.tokens import content_words, explode_words
from papertone.session import run_concurrently
from papertone.storage.scratch import staged

# Rare words carry little signal for clustering. A word in this many works keeps a quarter of its IDF weight.
DAMPED_WORKS = 4


def _fit_topic_model(
    docs: DataFrame, n_topics: int, n_features: int, max_iter: int, seed: int
) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=n_features, binary=True
    )
    summary = hashing_tf.transform(docs).select(
        Summarizer.metrics("count", "numNonZeros").summary(F.col("counts"))
    )
    n_docs, nonzero_counts = summary.first()[0]
    doc_freq = nonzero_counts.toArray()
    weights = (
        np.log((n_docs + 1) / (doc_freq + 1))
        * (doc_freq / (doc_freq + DAMPED_WORKS)) ** 2
    )
    stages = [
        hashing_tf,
        ElementwiseProduct(
            scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="tf_idf"
        ),
        VectorAssembler(inputCols=["tf_idf", "floor"], outputCol="features"),
        # Abstracts are roughly equidistant, so k-means|| initialization would just pick outliers.
        KMeans(
            k=n_topics,
            distanceMeasure="cosine",
            initMode="random",
            maxIter=max_iter,
            seed=seed,
        ),
    ]
    return Pipeline(stages=stages).fit(docs)


def _rank_topic_words(assignments: DataFrame, k: int) -> DataFrame:
    """Return each topic's top `k` words by frequency times topic share, which down-ranks words common to all topics."""
    counts = (
        explode_words(assignments, "topic")
        .groupBy("topic", "word")
        .agg(F.count("*").alias("frequency"))
    )
    shares = counts.withColumn(
        "share",
        F.col("frequency") / F.sum("frequency").over(Window.partitionBy("word")),
    )
    return word_weights(
        top_per_group(
            shares, ["topic"], [(F.col("frequency") * F.col("share")).desc(), "word"], k
        )
    )


def learn_topics(
    works: DataFrame,
    stop_words: DataFrame,
    output: str,
    n_topics: int = 12,
    n_features: int = 1 << 15,
    max_iter: int = 10,
    cloud_size: int = 30,
    seed: int = 1,
) -> DataFrame:
    """Assign each work with a distinct DOI to a `topic`, numbered from 0.

    All words except stop words are hashed into `n_features` features. Writes the `model` and `clouds` (each topic's
    top words with their weights) to the new folder `output`.
    """
    # Cosine distance is undefined for a zero vector, so add a small constant feature to every work.
    docs = staged(content_words(works, stop_words, "doi")).withColumn(
        "floor", F.lit(1e-3)
    )
    output_cols = ("doi", F.size("words").cast("bigint").alias("n_words"), "topic")
    if docs.isEmpty():
        return docs.withColumn("topic", F.lit(0)).select(*output_cols)
    model = _fit_topic_model(docs, n_topics, n_features, max_iter, seed)
    assignments = model.transform(docs).withColumnRenamed("prediction", "topic")
    write_clouds = partial(
        _rank_topic_words(assignments, cloud_size).write.parquet, f"{output}/clouds"
    )
    run_concurrently(
        works.sparkSession, partial(model.save, f"{output}/model"), write_clouds
    )
    return assignments.select(*output_cols)
