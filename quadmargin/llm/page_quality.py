"""Good and bad pages, told apart by a linear model over simple shares of their text.

The model is fitted by Spark ML and applied as a column expression, so pages never leave Spark's own engine.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.llm.quality import PLACE
from quadmargin.llm.sampling import sample_each, text_place

SENTENCE_SIGNS = ".,;:'\"()-"
OTHER_SIGNS = "".join(c for c in string.punctuation if c not in SENTENCE_SIGNS + "!")
COUNTED = (string.ascii_uppercase, string.digits, SENTENCE_SIGNS, "!", OTHER_SIGNS, " \t\r\n")


def visible_text(html: Column) -> Column:
    """Text between the tags, without scripts, styles, comments and named entities."""
    return F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")


def text_shares(text: Column) -> Column:
    """Shares of capitals, digits, kinds of signs and white space among the characters of a text; null for an empty one."""
    length = F.nullif(F.length(text), F.lit(0))
    return F.when(length.isNotNull(), F.array(*[1 - F.length(F.translate(text, counted, "")) / length for counted in COUNTED]))


def fit_bad_text(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", sample: int = 10_000, longest: int = 20_000) -> list[float] | None:
    """Weights of the shares, then an intercept, of a model for label 0; null unless both labels occur.

    About ``sample`` distinct texts are read, half of them for each label, so that both count alike.  Rows made by
    ``quality.with_labels`` give them without moving all texts.
    """
    place = F.col(PLACE) if PLACE in labelled.columns else text_place(F.col(text_col))
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), place.alias("place"))
    chosen = sample_each(rows, "label", sample // 2, longest, place=F.col("place")).select((1.0 - F.col("label")).alias("label"), text_shares(F.col("text")).alias("shares"))
    chosen = chosen.where("shares is not null").select("label", array_to_vector("shares").alias("features")).persist()
    try:
        if chosen.select("label").distinct().count() < 2:
            return None
        model = LogisticRegression(regParam=0.001).fit(chosen)
    finally:
        chosen.unpersist()
    return [*model.coefficients.toArray().tolist(), model.intercept]


def is_bad(text: Column, weights: list[float] | None) -> Column:
    """Whether the model finds a text bad; null for an empty text, or without a model."""
    if weights is None:
        return F.lit(None).cast("boolean")
    terms = F.zip_with(text_shares(text), F.array(*[F.lit(w) for w in weights[:-1]]), lambda share, weight: share * weight)
    return F.aggregate(terms, F.lit(weights[-1]), lambda total, term: total + term) > 0
