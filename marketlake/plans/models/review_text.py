"""Predict scores from review text and extract complaint topics from poor reviews."""

import itertools
import unicodedata

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    split,
    struct,
    when,
)

from marketlake.functions import casts, text
from marketlake.operators.frames import all_not_null
from marketlake.operators.joins import skew_join
from marketlake.plans import entities
from marketlake.plans.models.training import is_held_out
from marketlake.plans.silver.views import SILVER_REVIEWS
from marketlake.sources import Source, SourceLike, open_source
from marketlake.workspace import materialize

_HASHED_FEATURES = 2**16
_NEUTRAL_SCORE = 3.0
# These Spanish stop words are kept because they change the meaning of a complaint.
_NEGATIONS = ("no", "ni", "nada", "sin")


def _tokenise_reviews(reviews: DataFrame) -> DataFrame:
    full_text = concat_ws(". ", "review_comment_title", "review_comment_message")
    score = casts.star_score("review_score").alias("score")
    return reviews.select(
        "review_id", "order_id", score, text.tokenize(full_text).alias("tokens")
    )


def review_text_score_model(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a ``predicted_score`` for each unscored or held-out review that has a comment.

    Uses naive Bayes over unigrams and bigrams, which trains in a single pass. The prediction is
    the median of the predicted distribution, which minimises the expected absolute error.
    """
    silver_reviews = SILVER_REVIEWS.read(open_source(spark, source))
    with_comments = silver_reviews.where(all_not_null("review_comment_message"))
    reviews = _tokenise_reviews(with_comments).withColumn(
        "phrases", text.extract_phrases("tokens")
    )
    hashing_tf = HashingTF(
        inputCol="phrases", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    with_features = hashing_tf.transform(reviews)
    is_training = all_not_null("score") & ~is_held_out("review_id")
    training = with_features.where(is_training)
    to_predict = with_features.where(~is_training)
    scores = sorted(training.agg(collect_set("score")).first()[0])
    prediction = lit(_NEUTRAL_SCORE)
    if scores:
        model = NaiveBayes(labelCol="score", smoothing=0.1).fit(training)
        to_predict = model.transform(to_predict).withColumn(
            "chances", vector_to_array("probability")
        )
        probabilities = (col("chances")[i] for i in range(len(scores)))
        reaches_median = [
            cumulative >= 0.5 for cumulative in itertools.accumulate(probabilities)
        ]
        prediction = coalesce(
            *map(when, reaches_median, map(float, scores)), prediction
        )
    return to_predict.select(
        "review_id", "order_id", "score", prediction.alias("predicted_score")
    )


def review_complaint_topics(
    spark: SparkSession,
    source: SourceLike,
    min_share: float = 0.01,
    min_contrast: float = 2.0,
) -> DataFrame:
    """Extract recurring themes from poor reviews and measure their prevalence per category.

    A theme comes from a word that appears in at least ``min_share`` of poor reviews and is at least
    ``min_contrast`` times as frequent there as in other reviews. Per ``theme`` and ``category``,
    ``poor_reviews`` counts the poor reviews that mention it, ``category_share`` is their share of
    the category's poor reviews with text, and ``lift`` is that share divided by the overall share.
    """
    tables = open_source(spark, source)
    reviews = materialize(_extract_review_phrases(tables))
    poor_count, other_count = reviews.agg(
        count_if("is_poor"), count_if(~col("is_poor"))
    ).first()
    themes = _extract_themes(
        reviews,
        max(min_share * poor_count, 2),
        min_contrast * poor_count / max(other_count, 1),
    )

    poor_reviews = reviews.where("is_poor")
    phrases = poor_reviews.select("order_id", explode("phrases").alias("theme"))
    mentions = materialize(skew_join(phrases, themes, "theme", "left_semi"))
    overall_shares = mentions.groupBy("theme").agg(
        (count("*") / max(poor_count, 1)).alias("overall_share")
    )

    order_items = skew_join(
        entities.baskets(tables), entities.product_categories(tables), "product_id"
    )
    categories = order_items.select("order_id", "category").distinct()

    def count_by_category(df: DataFrame, *keys: str) -> DataFrame:
        counts_per_order = df.groupBy("order_id", *keys).count()
        joined = skew_join(counts_per_order, categories, "order_id", "left")
        return (
            joined.fillna({"category": entities.UNKNOWN})
            .groupBy("category", *keys)
            .sum("count")
        )

    category_totals = count_by_category(poor_reviews).toDF(
        "category", "category_reviews"
    )
    mention_counts = count_by_category(mentions, "theme").toDF(
        "category", "theme", "poor_reviews"
    )
    share = col("poor_reviews") / col("category_reviews")
    return (
        mention_counts.join(category_totals, "category")
        .join(overall_shares, "theme")
        .select(
            "theme",
            "category",
            "poor_reviews",
            share.alias("category_share"),
            (share / col("overall_share")).alias("lift"),
        )
    )


def _extract_review_phrases(source: Source) -> DataFrame:
    """Return the ``is_poor`` flag and ``phrases`` for each distinct scored review with text."""
    stop_words = [
        unicodedata.normalize("NFD", word).encode("ascii", "ignore").decode()
        for word in StopWordsRemover.loadDefaultStopWords("spanish")
        if word not in _NEGATIONS
    ]
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="words", stopWords=stop_words, caseSensitive=True
    )
    has_text = all_not_null("review_comment_title") | all_not_null(
        "review_comment_message"
    )
    with_text = _tokenise_reviews(SILVER_REVIEWS.read(source).where(has_text))
    reviews = with_text.where(all_not_null("score")).distinct()
    return remover.transform(reviews).select(
        "order_id",
        (col("score") <= entities.MAX_LOW_SCORE).alias("is_poor"),
        array_distinct(text.extract_phrases("words")).alias("phrases"),
    )


def _extract_themes(
    reviews: DataFrame, min_poor_count: float, min_poor_ratio: float
) -> DataFrame:
    """Return a ``theme`` per discriminative word: its majority bigram, or else the word itself.

    This merges the two words of a collocation into a single theme.
    """
    phrase_counts = (
        reviews.select("is_poor", explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(
            count_if("is_poor").alias("poor"), count_if(~col("is_poor")).alias("others")
        )
    )
    frequent_phrases = phrase_counts.where(col("poor") > min_poor_count / 2)
    is_unigram = col("phrase") == col("word")
    word_stats = (
        frequent_phrases.withColumn("word", explode(split("phrase", " ")))
        .groupBy("word")
        .agg(
            F.max(when(is_unigram, col("poor"))).alias("poor"),
            F.max(when(is_unigram, col("others"))).alias("others"),
            F.max(when(~is_unigram, struct("poor", "phrase"))).alias("pair"),
        )
    )
    poor_count = col("poor")
    top_bigram = col("pair")
    is_discriminative = (poor_count >= min_poor_count) & (
        poor_count >= min_poor_ratio * col("others")
    )
    theme = when(2 * top_bigram.poor > poor_count, top_bigram.phrase).otherwise(
        col("word")
    )
    return word_stats.where(is_discriminative).select(theme.alias("theme")).distinct()
