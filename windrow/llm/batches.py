"""Helpers for applying Arrow and NumPy functions to a text column in batches of about 1 MB, without splitting rows."""

from __future__ import annotations

import ctypes
import platform
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.columns import text_or_empty, unique_column_name

SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def where(self, vocab_mask: np.ndarray) -> TokenizedTexts:
        """Filter each text to the words selected by ``vocab_mask``, a boolean mask over ``distinct``."""
        word_mask = vocab_mask[self.index]
        return TokenizedTexts(
            self.distinct,
            self.index[word_mask],
            lengths_to_offsets(word_mask)[self.bounds],
        )


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``func`` to arrays of non-null texts.

    ``keep`` lists the input columns to pass through (all by default). Each task gets its own copy of ``func``.
    """
    temp_col = unique_column_name(df, "text")
    input_df = df.select(
        *(["*"] if keep is None else keep),
        make_valid_utf8(text_or_empty(text_col)).alias(temp_col),
    )
    return map_last_column(input_df, func, schema, slice_bytes)


def map_last_column(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the last column, which must hold non-null strings or lists, with the columns ``func`` derives from it."""
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    df = df.drop(*added_schema.names)
    # Temporarily rename columns by position, since ``mapInArrow`` does not support dots in column names.
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    output_schema = StructType(renamed_df.schema.fields[:-1] + added_schema.fields)
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_size):
            *passthrough, values = batch.columns
            computed = [
                pa.array(column, dtype)
                for column, dtype in zip(func(values), arrow_types, strict=True)
            ]
            yield pa.record_batch(passthrough + computed, names=output_names)

    return map_batches(renamed_df, process_batches, output_schema).toDF(
        *df.columns[:-1], *added_schema.names
    )


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` while limiting memory use outside the executor heap, which Spark does not manage.

    Sets ``ARROW_BATCH_BYTES_CONF`` to a small value unless the session already sets it, since each batch is buffered
    several times in transit to Python. Workers are reused across tasks, so unused memory is released before and after.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)

    def run_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _trim_heap()
        yield from func(batches)
        _trim_heap()

    return df.mapInArrow(run_and_release_memory, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice's last column holds about ``size`` bytes or list elements."""
    for batch in batches:
        values = batch.columns[-1]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = lengths_to_offsets(lengths.to_numpy())[:-1] // size
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in a string or binary array, along with the value offsets."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, texts.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and value offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedTexts:
    """Split texts into words on ASCII whitespace and any extra ASCII ``separators``, lowercasing ASCII letters."""
    data, offsets = to_utf8_buffers(texts)
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    normalized = data.tobytes().translate(
        bytes.maketrans(upper + separators, lower + b" " * len(separators))
    )
    word_lists = pc.ascii_split_whitespace(from_utf8_buffers(normalized, offsets))
    encoded = word_lists.flatten().dictionary_encode()
    words = TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
    return words.where(pc.binary_length(words.distinct).to_numpy() > 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _trim_heap() -> None:
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
