"""Multinomial naive Bayes implemented with aggregations and joins, for any number of words and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log,
    log1p,
    min_by,
    size,
)

from mirante.operators.lookups import lookup
from mirante.workspace import materialize


def predict_naive_bayes(
    training_df: DataFrame, texts_df: DataFrame, smoothing: float
) -> DataFrame:
    """Return the ``predicted`` training ``label`` for each distinct ``words`` array in ``texts_df``.

    A label's score is a baseline that assumes none of the words occurred with it in training, plus a gain for each
    word that did. Of the labels with no gain, only the one with the best baseline can win, which avoids a cross join
    of texts and labels. Out-of-vocabulary words are ignored, and ties go to the label that sorts first.
    """
    tokens_df = training_df.select("label", explode("words").alias("word"))
    word_counts_df = materialize(tokens_df.groupBy("word", "label").count(), "counts")
    vocabulary_df = materialize(word_counts_df.select("word").distinct(), "vocabulary")
    unseen_log_prob = log(
        smoothing / (F.sum(size("words")) + smoothing * max(vocabulary_df.count(), 1))
    )
    log_prior = log(count("*"))
    labels_df = materialize(
        training_df.groupBy("label").agg(
            log_prior.alias("prior"), unseen_log_prob.alias("unseen")
        ),
        "labels",
    )

    distinct_texts_df = texts_df.select("words").distinct()
    known_words_df = lookup(
        distinct_texts_df.withColumn("word", explode("words")),
        vocabulary_df,
        "word",
        "semi",
    )
    text_lengths_df = materialize(
        distinct_texts_df.join(
            known_words_df.groupBy("words").count(), "words", "left"
        ).fillna(0),
        "texts",
    )
    best_label = min_by(
        "label", expr("struct(-(prior + count * unseen + gain), label)")
    )

    distinct_lengths = lit(
        [row["count"] for row in text_lengths_df.select("count").distinct().collect()]
    ).cast("array<bigint>")
    labels_by_length = labels_df.withColumns(
        {"count": explode(distinct_lengths), "gain": lit(0.0)}
    ).groupBy("count", "gain")
    baseline_df = lookup(
        text_lengths_df,
        materialize(labels_by_length.agg(best_label.alias("label")), "default-labels"),
        "count",
        "inner",
    )
    gains_df = word_counts_df.select(
        "word", "label", log1p(col("count") / smoothing).alias("gain")
    )
    text_gains_df = lookup(
        text_lengths_df.withColumn("word", explode("words")), gains_df, "word", "inner"
    ).drop("word")
    candidates_df = (
        text_gains_df.unionByName(baseline_df)
        .groupBy("words", "count", "label")
        .agg(F.sum("gain").alias("gain"))
    )
    return (
        lookup(candidates_df, labels_df, "label")
        .groupBy("words")
        .agg(best_label.alias("predicted"))
    )
