"""Helpers for running vectorised text processing inside Spark tasks, in blocks of bounded size."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Small enough that arrays with one element per byte of text still fit in the CPU cache.
BLOCK_BYTES = 2**18


class _PickleByValue:
    """Serialises a value with its class definitions, which a plain broadcast would need to import on workers."""

    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserialises it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as `id long, text string` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_into_blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows of the given sizes into contiguous slices that exceed `limit` by at most one row."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(sizes)]))


def get_row_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each byte string or list, plus one so that empty rows count towards the block size."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return lengths.fill_null(0).to_numpy() + 1


def apply_block_udf(
    func: Callable[..., Sequence],
    result_ddl: str,
    *inputs: Column,
    limit: int = BLOCK_BYTES
) -> Column:
    """Compute a struct column with `func`, which takes a block of each input and returns an array per output field.

    Block size is measured on the first input. Columns that are not in `inputs` never leave the JVM.
    """
    schema = arrow_schema(result_ddl)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in split_into_blocks(get_row_sizes(arrays[0]), limit):
                results = func(*(array[row_slice] for array in arrays))
                yield pa.record_batch(list(results), schema=schema).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into each filter on its result and evaluate it twice.
    return arrow_udf(process_batches, result_ddl).asNondeterministic()(*inputs)


def apply_row_udf(
    func: Callable[..., Sequence], result_ddl: str, *inputs: Column
) -> Column:
    """Row-wise version of `apply_block_udf`: `func` takes one row's Python values and returns its output fields."""
    return apply_block_udf(
        lambda *arrays: zip(*map(func, *(array.to_pylist() for array in arrays))),
        result_ddl,
        *inputs
    )
