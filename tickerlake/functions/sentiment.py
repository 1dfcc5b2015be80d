"""Article sentiment from the provider's per-entity scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.functions.numbers import to_number


def _score(entity: Column) -> Column:
    return entity[F.lit("sentiment_score")]


def scored_entities(entities: Column) -> Column:
    """Entities that carry a ``sentiment_score`` key (its value may still be null)."""
    return F.filter(entities, lambda e: F.map_contains_key(e, F.lit("sentiment_score")))


def score_is_bad(entities: Column) -> Column:
    """Whether some entity has the key with a null or non-numeric value."""
    return F.coalesce(
        F.exists(scored_entities(entities), lambda e: to_number(_score(e)).isNull()),
        F.lit(False),
    )


def article_sentiment(entities: Column) -> Column:
    """Plain mean of the scores present, summed in entity order; 0.0 if none; null if a score is bad.

    Entities are not matched to any ticker: every scored entity counts.
    """
    scored = scored_entities(entities)
    total = F.aggregate(scored, F.lit(0.0), lambda acc, e: acc + to_number(_score(e)))
    mean = F.coalesce(F.try_divide(total, F.size(scored).cast("double")), F.lit(0.0))
    return F.when(score_is_bad(entities), F.lit(None).cast("double")).otherwise(mean)
