"""Threshold-scaled sketches of documents, with built-in functions only.

A sketch holds every shingle hash that lies in the lowest ``1 / scale`` of the hash range (Irber et al.,
"Lightweight compositional analysis of metagenomes with FracMinHash", 2022). Whether a shingle is kept does not depend
on the document, so a sketch grows with its text, sketches merge by union, and the share of a short text that a very
long one contains is estimated as well as if both were equally long.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from windrow.llm.columns import text_or_empty, unique_column_name

SHINGLE_WORDS = 5
SCALE = 8
HASH_RANGE = 1 << 63


def sketch(text: str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The kept hashes of a text's shingles, ascending. Words are lower-cased and split at ASCII white space.

    A text of fewer words than a shingle is one shingle; a null or blank text has none. A text of few shingles may well
    have an empty sketch: lower the ``scale`` for short texts.
    """

    def hashes(words: Column) -> Column:
        shingle_starts = F.slice(
            words, 1, greatest(size(words) - (shingle_words - 1), lit(1))
        )
        return transform(
            shingle_starts,
            lambda _, at: shiftrightunsigned(
                xxhash64(F.slice(words, at + 1, shingle_words)), 1
            ),
        )

    words = transform(
        array_remove(split(lower(text_or_empty(text)), r"\s+"), ""),
        lambda word: xxhash64(word),
    )
    # Passing the words through a lambda splits the text once instead of once per shingle.
    return sort_array(
        array_distinct(downsample_sketch(transform(array(words), hashes)[0], scale))
    )


def fingerprint(hashes: Column, text: str) -> Column:
    """The sketch of a text or, if that is empty although the text has words, one hash of the whole text.

    That hash is negative and so in no sketch: such a text is like its copies and like nothing else.
    """
    whole = array(xxhash64(text_or_empty(text)).bitwiseOR(lit(-HASH_RANGE)))
    return when(
        (size(hashes) == 0) & text_or_empty(text).rlike(r"\S"), whole
    ).otherwise(hashes)


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """The sketch that the same text has at a greater scale."""
    return F.filter(hashes, lambda value: value <= (HASH_RANGE - 1) // scale)


def merge(left: Column, right: Column) -> Column:
    """The sketch of all shingles of two texts."""
    return sort_array(array_union(left, right))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of ``part``'s shingles that ``whole`` has. An empty sketch lies only in an empty one."""
    shared = size(array_intersect(part, whole))
    return coalesce(try_divide(shared, size(part)), (size(whole) == 0).cast("double"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The estimated Jaccard similarity of the shingles behind two fingerprints; 1 if both texts are blank."""
    shared = size(array_intersect(left, right))
    return coalesce(try_divide(shared, size(array_union(left, right))), lit(1.0))


def to_hex(hashes: Column) -> Column:
    """A sketch as text, sixteen lowercase hex digits for each hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def with_fingerprints(
    docs: DataFrame,
    texts: Mapping[str, str],
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """For every ``name: column`` of ``texts``, add the text's fingerprint as hashes, in place of any column so named.

    Sketching is the costly step, so a text that is compared several times should pass through here once. A null or
    blank text has no hashes.
    """
    working = {
        name: unique_column_name(docs, f"hashes_{at}") for at, name in enumerate(texts)
    }
    sketched = docs.withColumns(
        {
            working[name]: sketch(column, shingle_words, scale)
            for name, column in texts.items()
        }
    )
    marked = sketched.withColumns(
        {
            name: fingerprint(col(working[name]), column)
            for name, column in texts.items()
        }
    )
    return marked.drop(*working.values())


def compare_fingerprints(
    docs: DataFrame, own: str, others: Mapping[str, str]
) -> DataFrame:
    """Like ``compare_texts``, for columns that ``with_fingerprints`` has made."""
    added = {"fingerprint": to_hex(col(own))}
    for name, other in others.items():
        added[f"{name}_fingerprint"] = to_hex(col(other))
        added[f"near_{name}"] = jaccard_similarity(col(own), col(other))
        added[f"contained_in_{name}"] = containment(col(own), col(other))
    return docs.withColumns(added)


def compare_texts(
    docs: DataFrame,
    others: Mapping[str, str],
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Add each row's ``fingerprint``, and compare it with those of the row's other text columns.

    For every ``name: column`` of ``others`` this adds ``<name>_fingerprint``, the resemblance ``near_<name>`` and
    ``contained_in_<name>``. Rows are independent, so repeated rows give repeated results and nothing is shuffled.
    A very long text needs some tens of bytes of memory for each of its words.
    """
    own = unique_column_name(docs, "sketch")
    theirs = {name: unique_column_name(docs, f"sketch_{name}") for name in others}
    sketches = {own: text} | {theirs[name]: column for name, column in others.items()}
    return compare_fingerprints(
        with_fingerprints(docs, sketches, shingle_words, scale), own, theirs
    ).drop(*sketches)
