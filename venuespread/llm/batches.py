"""Arrow batches in, Arrow batches out: how the text operators run Python next to the data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from venuespread.session import prefer_small_batches

ROWS = 256  # rows handled at a time, so that a worker holds few texts at once
BYTES = 1 << 21  # of text and binary values handled at a time; a single longer one is handled alone


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, rows: int = ROWS, size: int = BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with up to ``rows`` rows and ``size`` bytes in text and binary columns; a larger row is alone."""
    ends = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) or pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
            ends += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(ends), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + size, "right"))))
        yield batch.slice(start, end - start)
        start = end


def add_columns(
    df: DataFrame,
    make: Callable[[], Callable[..., list]],
    inputs: list[str],
    added: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Append columns computed by Python from the columns ``inputs``, without a shuffle.

    ``make()`` runs once per task and returns the function that turns lists of
    input values into lists of result values, one list for each field of the
    DDL text ``added``.  The columns ``keep`` (all, by default) pass through
    untouched; one that has the name of an added column is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in new.fields]
        work = make()
        for batch in batches:
            for part in slices(batch):
                values = work(*(part.column(c).to_pylist() for c in inputs))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(v, t) for v, t in zip(values, types, strict=True)],
                    names=kept + new.names,
                )

    prefer_small_batches(df.sparkSession)
    return df.select(*dict.fromkeys(kept + inputs)).mapInArrow(run, schema)
