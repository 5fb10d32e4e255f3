"""Sentiment classification and topic modelling for review comments."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    unwrap_udt,
    when,
    zip_with,
)

from buyerlens.features.reviews import is_low_score
from buyerlens.functions.dates import calendar_days
from buyerlens.functions.money import ratio
from buyerlens.functions.text import tokenize_words
from buyerlens.models.evaluation import area_under_roc, report_quality
from buyerlens.models.topics import fit_topics
from buyerlens.operators.joins import global_aggregate
from buyerlens.sources.parquet import parquet_sink
from buyerlens.sources.scratch import checkpoint
from buyerlens.sources.summaries import create_summary_df
from buyerlens.tables import REVIEW_MESSAGE, REVIEWS

# Hash bucket counts. Feature hashing bounds the model size without dropping any terms.
HASHED_TERMS = 1 << 17
TOPIC_HASH_BUCKETS = 1 << 16

# Number of LDA training passes over the comments.
TOPIC_PASSES = 20

_TOPIC_SCHEMA = (
    "review_id string, order_id string, is_negative boolean, "
    "topic_id bigint, topic_terms string, topic_share double, topic_mix array<double>"
)


def _comments(reviews: DataFrame) -> DataFrame:
    return reviews.filter(isnotnull(REVIEW_MESSAGE)).select(
        *REVIEWS.key,
        "review_creation_date",
        is_low_score().alias("is_negative"),
        tokenize_words(col(REVIEW_MESSAGE)).alias("words"),
    )


def _with_terms(comments: DataFrame) -> DataFrame:
    """Replace ``words`` with a ``terms`` column of unigrams and bigrams. The bigrams capture negation."""
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    return comments.withColumn("terms", concat("words", array_compact(bigrams))).drop(
        "words"
    )


def _score_terms(comments: DataFrame, model_path: str) -> DataFrame:
    scored = PipelineModel.load(model_path).transform(comments)
    probability = vector_to_array(col("probability"))[1]
    return scored.select(
        *comments.columns, probability.alias("negative_probability")
    ).drop("terms")


def score_sentiment(messages: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``negative_probability`` to rows with a non-null review message."""
    return _score_terms(
        _with_terms(messages.withColumn("words", tokenize_words(col(REVIEW_MESSAGE)))),
        model_path,
    )


def review_sentiment_model(
    reviews: DataFrame, output: str, held_out_days: int = 90
) -> DataFrame:
    """Train a classifier on pre-holdout comments to predict low review scores, save it, and score every comment."""
    comments = checkpoint(_with_terms(_comments(reviews)))
    age = calendar_days(
        "review_creation_date",
        global_aggregate(comments, F.max("review_creation_date")),
    )
    comments = comments.withColumn("held_out", coalesce(age < held_out_days, lit(True)))

    train_df = comments.filter("NOT held_out").selectExpr(
        "terms", "double(is_negative) AS label"
    )
    # One empty comment per class keeps the fit defined when the training data is missing a class.
    prior = create_summary_df(
        reviews.sparkSession, [([], 0.0), ([], 1.0)], train_df.schema
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_TERMS, binary=True
    )
    classifier = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=40, tol=1e-4
    )
    Pipeline(stages=[hashing_tf, classifier]).fit(
        train_df.union(prior)
    ).write().overwrite().save(f"{output}/model")

    scored = _score_terms(comments, f"{output}/model")
    result = checkpoint(
        scored.select(*REVIEWS.key, "held_out", "is_negative", "negative_probability")
    )
    auc = area_under_roc(
        result.filter("held_out"), "is_negative", "negative_probability"
    )
    report_quality(
        reviews.sparkSession, output, {"held_out_area_under_roc": (auc, 0.5)}
    )
    return result


def review_topics(
    reviews: DataFrame, output: str, topics: int = 8, min_doc_freq: int = 5
) -> DataFrame:
    """Return each comment's topic distribution and dominant topic, using latent Dirichlet allocation (LDA).

    Writes one row per topic to ``output/topics`` with its top terms, its total weight across comments and the
    share of that weight from low-scoring reviews, which shows what customers complain about. A comment
    gets no topic if none of its terms appears in at least ``min_doc_freq`` comments.
    """
    spark = reviews.sparkSession
    stop_words = StopWordsRemover.loadDefaultStopWords("portuguese")
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )
    comments = checkpoint(
        remover.transform(_comments(reviews)).drop("words", "review_creation_date")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="slots", numFeatures=TOPIC_HASH_BUCKETS, binary=True
    )
    doc_freqs = (
        []
        if comments.isEmpty()
        else IDF(inputCol="slots").fit(hashing_tf.transform(comments)).docFreq
    )
    if max(doc_freqs, default=0) < min_doc_freq:
        return create_summary_df(spark, [], _TOPIC_SCHEMA).unionByName(
            comments.drop("terms"), allowMissingColumns=True
        )

    frequency_mask = Vectors.dense([count >= min_doc_freq for count in doc_freqs])
    frequency_filter = ElementwiseProduct(
        inputCol="slots", outputCol="features", scalingVec=frequency_mask
    )
    term_vectors = checkpoint(
        frequency_filter.transform(hashing_tf.transform(comments)).drop(
            "terms", "slots"
        )
    )
    lda = LDA(
        k=topics,
        maxIter=TOPIC_PASSES,
        subsamplingRate=1.0,
        # Each pass replaces the previous estimate. Most hash buckets may be empty, so the topic-term prior is small.
        learningOffset=0.001,
        learningDecay=0.01,
        topicConcentration=0.001,
        docConcentration=[0.4],
        optimizeDocConcentration=False,
        seed=1,
    )
    model = fit_topics(lda, term_vectors)
    PipelineModel(
        [remover, hashing_tf, frequency_filter, model]
    ).write().overwrite().save(f"{output}/model")

    labels = lit(_topic_labels(model, hashing_tf, comments))
    distribution = vector_to_array(col("topicDistribution"))
    comment_topics = checkpoint(
        model.transform(term_vectors).select(
            *REVIEWS.key, "is_negative", distribution.alias("mix")
        )
    )
    comment_topics = comment_topics.withColumn(
        "mix", when(array_max("mix") > 0, col("mix"))
    )

    weights_by_topic = comment_topics.select(
        "is_negative", posexplode("mix").alias("topic_id", "weight")
    ).groupBy("topic_id")
    negative_share = ratio(
        F.sum(col("weight") * col("is_negative").cast("int")), F.sum("weight")
    )
    topic_stats = weights_by_topic.agg(
        F.sum("weight").alias("comments"), negative_share.alias("negative_share")
    )
    parquet_sink(
        topic_stats.withColumn("topic_terms", labels[col("topic_id")]),
        f"{output}/topics",
    )

    dominant_topic = array_position("mix", array_max("mix")) - 1
    return comment_topics.select(
        *REVIEWS.key,
        "is_negative",
        dominant_topic.alias("topic_id"),
        get(labels, dominant_topic.cast("int")).alias("topic_terms"),
        array_max("mix").alias("topic_share"),
        col("mix").alias("topic_mix"),
    )


def _topic_labels(
    model: LDAModel, hashing_tf: HashingTF, comments: DataFrame
) -> list[str]:
    """Label each topic with the most frequent term in each of its top hash buckets."""
    top_buckets = [
        topic.termIndices
        for topic in model.describeTopics(maxTermsPerTopic=8).orderBy("topic").collect()
    ]
    # Without the checkpoint, Spark pushes the filter below the aggregation and hashes every occurrence of every term.
    term_counts = checkpoint(
        comments.select(explode("terms").alias("term")).groupBy("term").count()
    )
    bucket = unwrap_udt("slots")["indices"][0]
    hashed_terms = hashing_tf.transform(
        term_counts.withColumn("terms", array("term"))
    ).filter(bucket.isin(sum(top_buckets, [])))
    bucket_to_term = dict(
        hashed_terms.groupBy(bucket)
        .agg(max_by("term", struct("count", "term")))
        .collect()
    )
    return [
        " ".join(
            bucket_to_term[bucket] for bucket in buckets if bucket in bucket_to_term
        )
        for buckets in top_buckets
    ]
