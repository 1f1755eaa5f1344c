"""Helpers for applying vectorized functions to a column in bounded batches, and for working with ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Memory usage is a small multiple of the slice size, or of a single text if that is larger.
SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Byte classes for ``split_runs``: a word is a run of anything but ASCII whitespace.
WORD_BYTES = bytes(byte not in WHITE_SPACE for byte in range(256))


def text_of(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return df


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of a text or list column.

    Only ``source`` is sent to the Python workers, and it must not be null.
    """
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(compute(chunk)) for chunk in slices(values, size)]
        )

    # Mark the UDF nondeterministic, or the optimizer would inline it into a later filter and evaluate it twice.
    compute_udf = arrow_udf(compute_batch, spark_type).asNondeterministic()
    return with_struct_fields(limit_arrow_batch_size(df), compute_udf(source))


def slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a text or list array into consecutive slices of about ``size`` bytes or elements, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = row_offsets(length_fn(values).to_numpy()) // size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def row_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def remaining_in_row(lengths: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, count the elements remaining in its row, including itself."""
    return np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())


def reduce_rows(
    values: np.ndarray, lengths: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row of a ragged array along the last axis. Empty rows reduce to zero."""
    non_empty = lengths > 0
    reduced = ufunc.reduceat(values, row_offsets(lengths)[non_empty], axis=-1)
    result = np.zeros((*values.shape[:-1], len(lengths)), reduced.dtype)
    result[..., non_empty] = reduced
    return result


def shingle_spans(
    lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and width of every sliding window of ``size`` elements, and the window count per row.

    A row shorter than ``size`` yields one window, and an empty row yields none.
    """
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    starts = np.arange(counts.sum()) + np.repeat(
        row_offsets(lengths) - row_offsets(counts), counts
    )
    return starts, np.repeat(np.minimum(lengths, size), counts), counts


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts concatenated into one byte string, along with the byte length of each."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"".join(encoded), np.fromiter(map(len, encoded), np.int64, len(encoded))


class Runs(NamedTuple):
    """The tokens of a batch of texts, flattened in order, and the token count of each text."""

    pieces: pa.Array
    lengths: np.ndarray

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the distinct values and each token's index into them."""
        encoded = self.pieces.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def split_runs(texts: pa.Array, byte_classes: bytes = WORD_BYTES) -> Runs:
    """Split texts into runs of same-class bytes, dropping class 0. All non-ASCII bytes must share a class."""
    data, sizes = to_utf8_buffer(texts)
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    text_offsets = np.append(0, np.cumsum(sizes))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_token = classes[run_offsets[:-1]] > 0
    runs = pa.LargeStringArray.from_buffers(
        len(run_offsets) - 1, pa.py_buffer(run_offsets), pa.py_buffer(data)
    )
    return Runs(
        runs.filter(is_token),
        np.diff(np.searchsorted(run_offsets[:-1][is_token], text_offsets)),
    )
