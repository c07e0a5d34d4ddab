"""Cold-start model that predicts whether a user will like a movie from attributes alone, for new users or movies."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    sort_array,
    transform,
)

from reeltally.functions.catalog import remove_empty_genres, release_decade
from reeltally.models.holdout import hold_out
from reeltally.operators.dimensions import catalog, labelled_demographics
from reeltally.operators.joins import lookup
from reeltally.operators.ratings import USER_MOVIE_KEY, viewing_history
from reeltally.scratch import materialize, temporary_folder

NUM_FEATURES = 1 << 14


def _with_attributes(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Join rated user-movie pairs to gender, age band and movie ``traits``, dropping unknown users and movies."""
    genres = sort_array(
        array_distinct(coalesce(remove_empty_genres("genres"), array()))
    )
    traits = concat(array(lit(""), release_decade("title")), genres).alias("traits")
    with_demographics = lookup(
        viewing_history(ratings), labelled_demographics(users), "user_id"
    )
    return lookup(
        with_demographics, catalog(movies).select("movie_id", traits), "movie_id"
    )


def _feature_terms() -> Column:
    """Return each movie trait together with its feature crosses with gender and age band."""

    def cross_features(trait: Column) -> Column:
        return array(
            trait, concat_ws("|", "gender", trait), concat_ws("|", "age_band", trait)
        )

    return flatten(transform("traits", cross_features))


def _fit(examples: DataFrame) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=0.02, maxIter=25, tol=1e-5
    )
    labelled = examples.select(
        _feature_terms().alias("terms"),
        col("liked").cast("double").alias("label"),
        "count",
    )
    model = classifier.fit(hashing_tf.transform(labelled))
    # A newly fitted model's training summary references the SparkSession, which is not serializable once it has
    # observed any metrics. Save and reload the model to drop the summary.
    with temporary_folder(examples.sparkSession, "like_model") as folder:
        model.save(f"{folder}/model")
        return PipelineModel(
            [hashing_tf, LogisticRegressionModel.load(f"{folder}/model")]
        )


def cold_start_like_model(
    ratings: DataFrame, *, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Train on all but the latest batch and predict ``like_probability`` for each held-out user-movie pair.

    The model is a logistic regression on genres and release decade, crossed with gender and age band.
    Pairs with identical attributes and label are aggregated into one weighted row, so training cost
    scales with the number of distinct attribute combinations, not the number of ratings.
    """
    split = hold_out(ratings)
    train_df = (
        _with_attributes(split.training, movies, users)
        .groupBy("gender", "age_band", "traits", "liked")
        .count()
    )
    train_df = materialize(train_df, "examples")
    test_df = _with_attributes(split.held_out, movies, users)
    if train_df.isEmpty():
        return test_df.select(
            *USER_MOVIE_KEY, "liked", lit(0.5).alias("like_probability")
        )
    scored = _fit(train_df).transform(test_df.withColumn("terms", _feature_terms()))
    return scored.select(
        *USER_MOVIE_KEY,
        "liked",
        (1 - vector_to_array(col("probability"))[0]).alias("like_probability"),
    )
