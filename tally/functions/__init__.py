"""Column expressions (native Spark, whole-stage-codegen friendly) over arrays, text and numbers."""

from tally.functions.arrays import (
    duplicates_verdict,
    keep_odd,
    last_element,
    sum_negative,
    sum_positive,
)
from tally.functions.numbers import range_label, round_half_even, round_half_up, text_to_number
from tally.functions.text import capitalized_word_count

__all__ = [
    "capitalized_word_count",
    "duplicates_verdict",
    "keep_odd",
    "last_element",
    "range_label",
    "round_half_even",
    "round_half_up",
    "sum_negative",
    "sum_positive",
    "text_to_number",
]
