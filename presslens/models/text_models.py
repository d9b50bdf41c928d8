"""Linear models over term features, and the weights table that stores them.

A weights table has the schema (model_name, field, term, idf, weight). The row with the term
``<intercept>`` holds the intercept. ``field`` is the text column that a term is counted in and
defaults to ``content`` if null or missing. Externally trained models use the same schema, so every
scoring job accepts them too.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.functions.vectors import dot, concat_vectors
from presslens.models.linear import LinearScorer, fit_logistic
from presslens.models.svm import fit_svm
from presslens.models.training_set import TrainingSet
from presslens.operators.distribution import (
    collect_if_small,
    run_concurrently,
    small_batches,
)
from presslens.operators.labelling import with_prediction
from presslens.operators.reshaping import union_all
from presslens.operators.vectorizer import Vectorizer
from presslens.operators.vocabulary import (
    BAG_OF_WORDS,
    METADATA_WORDS,
    TFIDF,
    TermSpec,
    fit_vocabularies,
    explode_terms,
)
from presslens.sources.storage import materialize

INTERCEPT = "<intercept>"

# Default C for the main model: the sixth of the eight values in the hyperparameter sweep.
TUNED_C = 0.3727593720314942

WEIGHTS_SCHEMA = pa.schema(
    {
        "model_name": pa.string(),
        "field": pa.string(),
        "term": pa.string(),
        "idf": pa.float64(),
        "weight": pa.float64(),
    }
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recipe:
    """A model definition: its name in the weights table, one term spec per text field, and its fit function."""

    name: str
    specs: tuple[TermSpec, ...]
    fit: Callable[[TrainingSet], LinearScorer]

    @property
    def fields(self) -> list[str]:
        return [spec.field for spec in self.specs]


BOW_LOGISTIC = Recipe(
    "bow_logistic", (BAG_OF_WORDS,), partial(fit_logistic, balanced=True)
)
METADATA_LOGISTIC = Recipe(
    "metadata_logistic", (BAG_OF_WORDS, METADATA_WORDS), BOW_LOGISTIC.fit
)
TFIDF_SVM = Recipe("tfidf_svm", (TFIDF,), partial(fit_svm, c=TUNED_C, balanced=True))
RECIPES = {
    recipe.name: recipe for recipe in (BOW_LOGISTIC, METADATA_LOGISTIC, TFIDF_SVM)
}
# Recipes keyed by the model name used in reports.
REPORTED_MODELS = {
    "logistic": BOW_LOGISTIC,
    "metadata_logistic": METADATA_LOGISTIC,
    "svm": TFIDF_SVM,
}


def get_recipe(name: str) -> Recipe:
    if name not in RECIPES:
        raise ValueError(
            f"there is no model {name!r}; choose one of {', '.join(RECIPES)}"
        )
    return RECIPES[name]


def fit_vectorizers(recipe: Recipe, texts: DataFrame) -> list[Vectorizer]:
    """Fit the recipe's vectorizers on materialised, preprocessed texts."""
    return run_concurrently(
        texts.sparkSession, lambda spec: Vectorizer.fit(spec, texts), recipe.specs
    )


def fit_vectorizers_by_recipe(
    recipes: Collection[Recipe], texts: DataFrame
) -> dict[str, list[Vectorizer]]:
    """Like :func:`fit_vectorizers` for several recipes, keyed by name. Each field's terms are counted only once."""
    vocabularies = fit_vocabularies(
        texts, (spec for recipe in recipes for spec in recipe.specs)
    )
    by_spec = dict(
        zip(
            vocabularies,
            run_concurrently(
                texts.sparkSession,
                lambda item: Vectorizer.of(*item),
                vocabularies.items(),
            ),
        )
    )
    return {recipe.name: [by_spec[spec] for spec in recipe.specs] for recipe in recipes}


def fit_weights(
    recipe: Recipe, vectorizers: list[Vectorizer], train: DataFrame
) -> DataFrame:
    """Fit the recipe's model on preprocessed texts labelled with ``isfake``, and return its weights table."""
    vectors = train.withColumn(
        "vector", concat_vectors(*(v.vector() for v in vectorizers))
    )
    return fit_weights_from_vectors(recipe, vectorizers, vectors)


def fit_weights_from_vectors(
    recipe: Recipe, vectorizers: list[Vectorizer], vectors: DataFrame
) -> DataFrame:
    """Like :func:`fit_weights`, for rows that already have the ``vector`` column produced by the vectorizers."""
    widths = [vectorizer.width for vectorizer in vectorizers]
    with small_batches(vectors.sparkSession):
        scorer = recipe.fit(TrainingSet.of(vectors, sum(widths)))

    def build_table(
        field: str | None, terms: Sequence, idf: Sequence | None, weights: Sequence
    ) -> pa.Table:
        n = len(terms)
        columns = [
            [recipe.name] * n,
            [field] * n,
            terms,
            [None] * n if idf is None else idf,
            weights,
        ]
        return pa.table(columns, schema=WEIGHTS_SCHEMA)

    field_weights = zip(vectorizers, np.split(scorer.weights, np.cumsum(widths)[:-1]))
    tables = [
        build_table(v.spec.field, v.terms, v.idf, weights)
        for v, weights in field_weights
    ]
    intercept = build_table(None, [INTERCEPT], None, [scorer.intercept])
    return vectors.sparkSession.createDataFrame(
        pa.concat_tables([*tables, intercept]).combine_chunks()
    ).coalesce(1)


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from a weights table, ready to score preprocessed texts."""

    recipe: Recipe
    weights: DataFrame
    local_weights: pa.Table | None

    @classmethod
    def load(cls, recipe: Recipe, weights_table: DataFrame) -> "SavedModel":
        field = F.col("field") if "field" in weights_table.columns else F.lit(None)
        weights = weights_table.filter(F.col("model_name") == recipe.name).select(
            F.coalesce(field, F.lit("content")).alias("field"), "term", "idf", "weight"
        )
        local_weights = collect_if_small(weights, stored=True)
        if local_weights is not None and local_weights.num_rows == 0:
            log.warning(
                "the weights table has no model %r, so every text will score 0",
                recipe.name,
            )
        return cls(recipe, weights, local_weights)

    def scored(self, texts: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the model's score as ``output_col``.

        A model small enough to fit in a task is applied map-side, without a shuffle. A larger one
        is joined to the texts on their terms.
        """
        if self.local_weights is None:
            return self._scored_by_join(texts, output_col)
        score = F.lit(self._intercept)
        for spec in self.recipe.specs:
            field_weights = self._block(spec)
            score += dot(
                Vectorizer.of_table(spec, field_weights).vector(),
                field_weights["weight"].to_numpy(),
            )
        return texts.withColumn(output_col, score)

    def scorer(self, vectorizers: Sequence[Vectorizer]) -> LinearScorer:
        """Return a scorer aligned with the vectorizers' vocabularies. Terms missing from the model get weight 0."""

        def align_weights(vectorizer: Vectorizer) -> np.ndarray:
            field_weights = self._block(vectorizer.spec)
            return (
                field_weights["weight"]
                .take(pc.index_in(vectorizer.terms, field_weights["term"]))
                .fill_null(0.0)
                .to_numpy()
            )

        return LinearScorer(
            np.concatenate(list(map(align_weights, vectorizers))), self._intercept
        )

    @property
    def _intercept(self) -> float:
        return float(
            sum(
                self.local_weights.filter(pc.field("term") == INTERCEPT)[
                    "weight"
                ].to_pylist()
            )
        )

    def _block(self, spec: TermSpec) -> pa.Table:
        return self.local_weights.filter(
            (pc.field("term") != INTERCEPT) & (pc.field("field") == spec.field)
        )

    def _scored_by_join(self, texts: DataFrame, output_col: str) -> DataFrame:
        texts_with_id = materialize(
            texts.withColumn("_text", F.monotonically_increasing_id())
        )

        def score_field(spec: TermSpec) -> DataFrame:
            counts = (
                explode_terms(texts_with_id, spec, "_text")
                .groupBy("_text", "term")
                .count()
            )
            matched = counts.join(
                self.weights.filter(F.col("field") == spec.field), "term"
            )
            value, norm = F.col("count"), F.lit(1.0)
            if spec.tfidf:
                value = (1 + F.ln("count")) * F.coalesce("idf", F.lit(1.0))
                norm = F.sqrt(F.sum(value * value))
            return matched.groupBy("_text").agg(
                (F.sum(value * F.col("weight")) / norm).alias(output_col)
            )

        field_scores = union_all(map(score_field, self.recipe.specs))
        total_scores = field_scores.groupBy("_text").agg(
            F.sum(output_col).alias(output_col)
        )
        intercept = (
            self.weights.filter(F.col("term") == INTERCEPT)
            .select(F.sum("weight"))
            .scalar()
        )
        score = F.coalesce(output_col, F.lit(0.0)) + F.coalesce(intercept, F.lit(0.0))
        return texts_with_id.join(total_scores, "_text", "left").select(
            *texts.columns, score.alias(output_col)
        )


def predictions_by_model(
    models: Mapping[str, SavedModel], texts: DataFrame, keep_cols: list[str]
) -> DataFrame:
    """Return (``keep_cols``, model_name, score, prediction) for each text and model, scanning the texts once."""
    # An intermediate JVM step stops Spark from repeating the text preprocessing inside each model's UDF.
    texts = texts.fillna("", "content")
    for name, model in models.items():
        texts = model.scored(texts, name)
    return with_prediction(
        texts.unpivot(keep_cols, list(models), "model_name", "score")
    )
