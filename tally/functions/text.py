"""Text expressions evaluated inside the JVM with Java regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of non-white-space characters, where white space is Unicode white space
# plus the separators U+001C..U+001F (Python's ``str.split()`` rule).  A capitalised word is one
# whose first character has the Unicode uppercase property.  ``(?U)`` makes ``\s`` Unicode-aware;
# the look-behind accepts the start of the text or a white-space character before the letter.
CAPITALIZED_WORD_START = r"(?U)(?<![^\s\x1c-\x1f])\p{IsUppercase}"


def capitalized_word_count(text: Column) -> Column:
    """Number of words starting with an uppercase letter; 0 for ``''``, NULL for NULL."""
    return F.regexp_count(text, F.lit(CAPITALIZED_WORD_START)).cast("int")
