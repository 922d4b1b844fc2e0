"""Cluster message bodies into topics using spherical k-means on bag-of-words vectors.

Messages are short and rarely mix subjects, so each is assigned a single topic. This also makes it
cheap enough to train on the full dataset in every iteration. Feature hashing avoids truncating a
vocabulary, so even rare words are included.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.sentiment import stance_counts, stance_sums
from tickertone.functions.text import words
from tickertone.operators.messages import with_stance
from tickertone.operators.sentiment import with_sentiment_index
from tickertone.sources.scratch import cached, materialize

NO_TOPIC = -1

_NUM_HASHED_FEATURES = 2**15
_WORDS_PER_LABEL = 6
_SEED = 7


def compute_topic_mix(messages: DataFrame, topics: int) -> DataFrame:
    """Return the top words, message share and sentiment for each ticker and topic.

    Messages with no content words are assigned ``NO_TOPIC``, so shares sum to one.
    """
    documents = materialize(
        _with_content_words(with_stance(messages))
        .groupBy("ticker", "words")
        .agg(F.count("*").alias("messages"), *stance_counts())
    )
    has_words = F.size("words") > 0
    assignments = documents.filter(~has_words).withColumn("topic", F.lit(NO_TOPIC))
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    vectors = hashing_tf.transform(documents.filter(has_words))
    if not vectors.isEmpty():
        predictions = _fit_kmeans(vectors, topics).transform(vectors).drop("features")
        assignments = materialize(predictions.unionByName(assignments))
    return _aggregate_by_ticker(assignments, _label_topics(assignments))


def _with_content_words(messages: DataFrame) -> DataFrame:
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    return remover.transform(
        messages.withColumn("all_words", words(F.col("body")))
    ).withColumn("words", F.sort_array(F.array_distinct("words")))


def _word_hashes() -> Column:
    return F.unwrap_udt("features")["indices"]


def _fit_kmeans(vectors: DataFrame, topics: int) -> KMeansModel:
    # Initial centroids are sampled per partition, so reproducible results require deterministic
    # partitioning and row order.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted_vectors = (
        vectors.groupBy("features")
        .agg(F.sum("messages").alias("weight"))
        .repartition(num_partitions, _word_hashes())
        .sortWithinPartitions(_word_hashes())
    )
    kmeans = KMeans(
        k=topics,
        distanceMeasure="cosine",
        weightCol="weight",
        predictionCol="topic",
        seed=_SEED,
    )
    with cached(weighted_vectors):
        return kmeans.fit(weighted_vectors)


def _label_topics(documents: DataFrame) -> DataFrame:
    """Label each topic with its ``top_words``, ranked by how many of its messages contain them."""
    frequency_window = Window.partitionBy("topic").orderBy(F.desc("messages"), "word")
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    return (
        documents.select("topic", "messages", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .agg(F.sum("messages").alias("messages"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= _WORDS_PER_LABEL)
        .groupBy("topic")
        .agg(F.array_join(ranked_words["word"], " ").alias("top_words"))
    )


def _aggregate_by_ticker(documents: DataFrame, labels: DataFrame) -> DataFrame:
    message_count = F.sum("messages")
    topic_mix = documents.groupBy("ticker", "topic").agg(
        message_count.alias("messages"),
        (message_count / F.sum(message_count).over(Window.partitionBy("ticker"))).alias(
            "topic_share"
        ),
        *stance_sums(),
    )
    # Safe to broadcast: there is only one label per topic.
    labelled = topic_mix.join(F.broadcast(labels), "topic", "left")
    return with_sentiment_index(
        labelled.select("ticker", "topic", "top_words", *topic_mix.columns[2:])
    )
