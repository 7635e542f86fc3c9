"""Utilities for applying NumPy functions to a DataFrame's text column in slices of bounded size.

A task's working memory is a fixed multiple of the slice size, or of the longest text if that is larger.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linkrank.llm.arrays import sizes_to_offsets, row_groups

SLICE_BYTES = 1 << 19


class Texts(NamedTuple):
    """UTF-8 texts stored as a contiguous byte buffer with row offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def between(self, start: int, end: int) -> "Texts":
        offsets = self.offsets[start : end + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def strings(self) -> Iterator[str]:
        """Yield each text as a string, replacing invalid bytes with U+FFFD."""
        for start, end in zip(self.offsets[:-1], self.offsets[1:], strict=True):
            yield self.data[start:end].tobytes().decode(errors="replace")


def pack_texts(texts: Sequence[bytes]) -> Texts:
    return Texts(
        np.frombuffer(b"".join(texts), np.uint8),
        sizes_to_offsets([len(text) for text in texts]),
    )


def texts_from_arrow(column: pa.Array) -> Texts:
    """Return a ``Texts`` view of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    unsliced = Texts(
        np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
    )
    return unsliced.between(column.offset, column.offset + len(column))


def lists_from_arrow(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column, treating null lists as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column_name: str, max_elements: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_elements`` list values in ``column_name``, or a single oversized row."""
    for batch in batches:
        for start, end in row_groups(
            batch[column_name].offsets.to_numpy().astype(np.int64), max_elements
        ):
            yield batch[start:end]


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_column(matrix: np.ndarray) -> pa.Array:
    return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def map_texts(
    docs: DataFrame,
    compute: Callable[[Texts], Sequence],
    schema: str,
    carry: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each row of ``docs`` to its ``carry`` columns plus the columns that ``compute`` derives from ``text``."""
    return flat_map_texts(
        docs,
        lambda texts: (np.arange(texts.n_rows), compute(texts)),
        schema,
        carry,
        slice_bytes,
    )


def flat_map_texts(
    docs: DataFrame,
    compute: Callable[[Texts], tuple[np.ndarray, Sequence]],
    schema: str,
    carry: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each text to zero or more rows. ``compute`` returns their source row indices and the computed columns.

    A computed column replaces a ``carry`` column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    carry = [name for name in carry if name.lower() not in computed_schema.names]
    input_df = docs.select(
        col("text").cast("string"), *(name for name in carry if name != "text")
    )
    names = [*carry, *computed_schema.names]
    types = [to_arrow_type(field.dataType) for field in computed_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_from_arrow(batch["text"])
            for start, end in row_groups(texts.offsets, slice_bytes):
                source_indices, columns = compute(texts.between(start, end))
                passthrough = [
                    batch[name].take(start + source_indices) for name in carry
                ]
                computed = [
                    pa.array(column, arrow_type)
                    for column, arrow_type in zip(columns, types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*passthrough, *computed], names)

    return input_df.mapInArrow(
        process_batches,
        StructType([*(input_df.schema[name] for name in carry), *computed_schema]),
    )
