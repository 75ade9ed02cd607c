"""Text tokenization and case folding."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, replace

# Runs of letters, numbers and underscores, joined by single apostrophes or periods. The possessive
# quantifier lets a token of any length match without recursion.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:['’.][\p{L}\p{N}_]+)*+"


def fold_case(text: Column) -> Column:
    """Lowercase text using a context-independent, one-to-one character mapping.

    Unicode's full case mapping differs for two letters: it expands İ to two characters and maps a final Σ to ς.
    """
    return lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, preserving their order."""
    return regexp_extract_all(fold_case(text), lit(TOKEN_PATTERN), 0)
