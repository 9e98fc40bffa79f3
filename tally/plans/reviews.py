"""Text measures over product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import capitalized_word_count


def review_capitalized_words(product_review: DataFrame) -> DataFrame:
    """Per review, the number of words of the whole comment that start with a capital letter."""
    return product_review.select("review_id", capitalized_word_count(F.col("comments")).alias("capitalized_words"))
