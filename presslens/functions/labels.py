"""Map source ratings to binary labels: real (0) and fake (1)."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabelScheme:
    """Mapping of ratings to real, fake or unknown.

    Ratings are matched exactly. Lenient labelling treats unlisted ratings as fake; strict labelling
    leaves them unlabelled.
    """

    real: tuple[str, ...]
    fake: tuple[str, ...]
    unknown: tuple[str, ...] = ()

    def is_labelled(self, rating: Column) -> Column:
        return rating.isNotNull() & ~rating.isin(*self.unknown)

    def is_listed(self, rating: Column) -> Column:
        return rating.isin(*self.real, *self.fake)

    def isfake(self, rating: Column) -> Column:
        """Return 0 for a real rating and 1 otherwise. Assumes the rating is labelled."""
        return F.when(rating.isin(*self.real), 0).otherwise(1)


# Site ratings in the article corpus. The timestamp comes from records with misaligned columns.
ARTICLE_LABELS = LabelScheme(
    real=("reliable",),
    fake=(
        "bias",
        "fake",
        "unreliable",
        "rumor",
        "conspiracy",
        "clickbait",
        "junksci",
        "satire",
        "political",
        "hate",
    ),
    unknown=("unknown", "nan", "2018-02-10 13:43:39.521661"),
)

# Fact-checker verdicts.
CLAIM_LABELS = LabelScheme(
    real=("true", "mostly-true"),
    fake=("half-true", "barely-true", "false", "pants-fire"),
)


def class_name(isfake: Column) -> Column:
    return F.when(isfake == 1, "fake").otherwise("real")


def prediction(score: Column) -> Column:
    """Return the predicted class for a score. A score of exactly 0 is classified as real."""
    return (score > 0).cast("int")


def verdict(score: Column) -> Column:
    return F.when(score > 0, "FAKE").otherwise("REAL")
