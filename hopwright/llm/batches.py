"""Helpers for running NumPy code on Arrow batches within a Spark task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hopwright.llm.frames import to_utf8_bytes

# Process texts in slices of about this size so that the working arrays stay in the CPU cache.
SLICE_BYTES = 1 << 19

Value = TypeVar("Value")


def broadcast(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple[Any, ...]:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts that start in the same block of `slice_bytes`."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[..., Mapping[str, Any]], schema: str, *extra_cols: Column
) -> Column:
    """Return a struct column computed by applying `func` to slices of `text` in an Arrow UDF.

    `func` receives a list of UTF-8 texts and one Arrow array for each of `extra_cols`. It must
    return a mapping from every field of `schema` to one value per text.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def to_struct_array(values: Mapping[str, Any]) -> pa.Array:
        columns = [pa.array(values[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        results = [
            to_struct_array(
                func(
                    texts[row_slice].to_pylist(),
                    *(column[row_slice] for column in extra_arrays),
                )
            )
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], pa.struct(fields))])

    return arrow_udf(process_batch, return_type)(to_utf8_bytes(), *extra_cols)


def build_list_array(row_indices: np.ndarray, n_rows: int, **fields: Any) -> pa.Array:
    """Build one list of structs per row. The field values must be sorted by `row_indices`."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)
