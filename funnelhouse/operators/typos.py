"""An exact similarity join on strings at edit distance 1.

A pattern is a string with one character replaced by a wildcard. Two distinct strings differ by one substitution if
and only if they share a pattern, and insertions and deletions can be expressed similarly. Using patterns as the
join key generates only true matches, however similar the strings are otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _wildcard_hash(wildcard_position: Column, text: Column) -> Column:
    """Hash ``text`` with a wildcard before ``wildcard_position``; 0 means no wildcard."""
    return F.xxhash64(wildcard_position, text)


def one_edit_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all pairs of rows whose strings differ by one inserted, deleted or substituted code point.

    Strings must be unique and non-null on each side. Put the larger side on the right: it generates one pattern
    per character, versus three on the left. Only hashes are shuffled per pattern; candidate pairs are then verified.
    """
    position = F.col("_position")
    no_wildcard = F.lit(0)

    def explode_positions(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
        positions = F.explode(F.sequence(F.lit(1), F.length("_text") + 1)).alias(
            "_position"
        )
        return df.select(
            F.xxhash64(text_col).alias(id_col), F.col(text_col).alias("_text")
        ).select("*", positions)

    shortened = F.overlay("_text", F.lit(""), position, 1)
    replaced = _wildcard_hash(position, shortened)
    deleted = _wildcard_hash(no_wildcard, shortened)
    inserted = _wildcard_hash(position, F.col("_text"))
    is_past_end = position > F.length("_text")

    left_patterns = explode_positions(left, left_col, "_left").select(
        "_left",
        F.explode(
            F.when(is_past_end, F.array(inserted)).otherwise(
                F.array(inserted, replaced, deleted)
            )
        ).alias("_key"),
    )
    right_patterns = explode_positions(right, right_col, "_right").select(
        "_right",
        F.when(is_past_end, _wildcard_hash(no_wildcard, F.col("_text")))
        .otherwise(replaced)
        .alias("_key"),
    )
    # Force a sort-merge join: size estimates ignore the exploded patterns and could wrongly trigger a broadcast.
    candidates = (
        left_patterns.hint("merge")
        .join(right_patterns, "_key")
        .select("_left", "_right")
        .distinct()
    )
    return (
        candidates.join(left, F.col("_left") == F.xxhash64(left_col))
        .join(right, F.col("_right") == F.xxhash64(right_col))
        .filter(F.levenshtein(left_col, right_col, 1) == 1)
        .drop("_left", "_right")
    )
