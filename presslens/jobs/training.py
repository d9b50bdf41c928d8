"""Jobs that train and save models, starting from raw articles or any stored intermediate stage."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from presslens.functions.vectors import concat_vectors
from presslens.jobs.corpus import build_texts_from_articles, build_texts_from_stages
from presslens.models.text_models import (
    BOW_LOGISTIC,
    METADATA_LOGISTIC,
    RECIPES,
    Recipe,
    SavedModel,
    fit_vectorizers,
    fit_vectorizers_by_recipe,
    fit_weights,
    fit_weights_from_vectors,
    get_recipe,
)
from presslens.models.training_set import TrainingSet
from presslens.models.trees import fit_boosted_trees
from presslens.operators.distribution import run_concurrently, spread
from presslens.operators.embeddings import pooled_embeddings
from presslens.operators.labelling import labelled_articles, with_prediction
from presslens.operators.metrics import count_outcomes, per_class_report
from presslens.operators.reshaping import union_all
from presslens.operators.sampling import (
    TEST,
    TRAIN,
    VAL,
    in_split,
    bernoulli_sample,
    with_split,
)
from presslens.operators.vectorizer import Vectorizer
from presslens.operators.vocabulary import BAG_OF_WORDS
from presslens.sources.storage import Workspace
from presslens.sources.tables import read_stage, read_table


def train_text_model(
    spark: SparkSession,
    articles: str,
    stop_words: str,
    output: str,
    model: str = "tfidf_svm",
    vocabulary_share: float = 1.0,
) -> DataFrame:
    """Train bow_logistic, metadata_logistic or tfidf_svm on the train split of a table of articles.

    A ``vocabulary_share`` below 1 fits the vocabulary on a sample of the train split, to save time.
    Writes to ``output``: preprocessed ``texts`` by split, ``weights`` (vocabulary, IDF and model in one table),
    ``test_vectors``, ``predictions`` from the reloaded model, and their ``report``. Returns the predictions.
    """
    recipe = get_recipe(model)
    workspace = Workspace(spark, output)
    return _train(
        recipe,
        build_texts_from_articles(articles, stop_words, workspace, recipe.fields),
        workspace,
        vocabulary_share,
    )


def train_from_corpus(
    spark: SparkSession,
    corpus: str,
    split: str,
    output: str,
    model: str = "tfidf_svm",
    vocabulary_share: float = 1.0,
) -> DataFrame:
    """Like train-text-model, but reuse a stored corpus and split instead of recomputing them."""
    recipe = get_recipe(model)
    workspace = Workspace(spark, output)
    return _train(
        recipe,
        build_texts_from_stages(corpus, split, workspace, recipe.fields),
        workspace,
        vocabulary_share,
    )


def train_from_features(
    spark: SparkSession, features: str, vocabulary: str, output: str
) -> DataFrame:
    """Train bow_logistic on the vectors and labels written by export-features, without reading text.

    Writes to ``output``: ``weights``, ``predictions`` from the reloaded model, and their ``report``.
    Returns the predictions.
    """
    workspace = Workspace(spark, output)
    vectors = read_stage(spark, "features", features)
    vectorizers = [
        Vectorizer.of(BAG_OF_WORDS, read_stage(spark, "vocabulary", vocabulary))
    ]
    weights = workspace.write(
        "weights",
        fit_weights_from_vectors(
            BOW_LOGISTIC, vectorizers, vectors.filter(in_split(TRAIN))
        ),
    )
    return _store_predictions(
        SavedModel.load(BOW_LOGISTIC, weights).scorer(vectorizers).scored(vectors),
        workspace,
    )


def train_linear_models(
    spark: SparkSession, articles: str, stop_words: str, output: str
) -> DataFrame:
    """Train all three linear models concurrently on the same split, for use with evaluate-saved-models.

    Writes to ``output``: preprocessed ``texts`` by split, and a single ``weights`` table. Returns the weights.
    """
    workspace = Workspace(spark, output)
    train_df = build_texts_from_articles(
        articles, stop_words, workspace, METADATA_LOGISTIC.fields
    ).filter(in_split(TRAIN))
    vectorizers = fit_vectorizers_by_recipe(RECIPES.values(), train_df)

    def fit(recipe: Recipe) -> DataFrame:
        return fit_weights(recipe, vectorizers[recipe.name], train_df)

    return workspace.write(
        "weights", union_all(run_concurrently(spark, fit, RECIPES.values()))
    )


def store_embeddings(
    spark: SparkSession, encoder_outputs: str, output: str
) -> DataFrame:
    """Pool an encoder's token vectors into ``output``/embeddings, and return the stored rows."""
    outputs = spread(read_table(spark, "encoder_outputs", encoder_outputs), "row_no")
    return Workspace(spark, output).write("embeddings", pooled_embeddings(outputs))


def train_embedding_model(
    spark: SparkSession, articles: str, encoder_outputs: str, output: str
) -> DataFrame:
    """Train boosted trees on the pooled embeddings of the train split.

    Writes to ``output``: ``embeddings``, ``predictions`` for all splits, and their ``report``.
    Returns the predictions.
    """
    embeddings = store_embeddings(spark, encoder_outputs, output)
    split_df = with_split(labelled_articles(read_table(spark, "articles", articles)))
    vectors = split_df.join(embeddings, "row_no").withColumn(
        "vector", array_to_vector("embedding")
    )
    first_row = embeddings.first()
    embedding_dim = len(first_row.embedding) if first_row else 0
    trees = fit_boosted_trees(
        TrainingSet.of(vectors.filter(in_split(TRAIN)), embedding_dim)
    )
    return _store_predictions(trees.scored(vectors), Workspace(spark, output))


def _train(
    recipe: Recipe, texts: DataFrame, workspace: Workspace, vocabulary_share: float
) -> DataFrame:
    train_df = texts.filter(in_split(TRAIN))
    vectorizers = fit_vectorizers(recipe, bernoulli_sample(train_df, vocabulary_share))
    weights = workspace.write("weights", fit_weights(recipe, vectorizers, train_df))

    vector = concat_vectors(*(vectorizer.vector() for vectorizer in vectorizers)).alias(
        "vector"
    )
    workspace.write(
        "test_vectors", texts.filter(in_split(TEST)).select("row_no", "isfake", vector)
    )
    return _store_predictions(SavedModel.load(recipe, weights).scored(texts), workspace)


def _store_predictions(scored_df: DataFrame, workspace: Workspace) -> DataFrame:
    predictions = with_prediction(
        scored_df.select("row_no", "split", "isfake", "score")
    )
    stored_df = workspace.write("predictions", predictions)
    holdout_counts = count_outcomes(stored_df.filter(in_split(VAL, TEST)), ["split"])
    workspace.report("report", per_class_report(holdout_counts, ["split"]))
    return stored_df
