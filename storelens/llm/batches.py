"""Adding columns computed in Python to a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.workspace import new_work_dir


def with_computed_columns(df: DataFrame, inputs: list[str], fields: list[T.StructField],
                          make: Callable[[], Callable[..., list]], without: tuple[str, ...] = ()) -> DataFrame:
    """Append ``fields`` to ``df``, computed from the columns ``inputs``.

    ``make`` runs once per task and returns the function that turns the input columns
    of one batch (Arrow arrays) into one list or Arrow array per field. Input columns
    whose names clash with a field are replaced; those in ``without`` are only read and do not come
    back. No rows are added or dropped.
    """
    fresh = {f.name.lower() for f in fields} | {c.lower() for c in without}
    kept = [f for f in df.schema.fields if f.name.lower() not in fresh]
    args = [f"__arg{i}" for i in range(len(inputs))]
    source = df.select(*[F.col(_quoted(f.name)) for f in kept],
                       *[F.col(_quoted(c)).alias(a) for c, a in zip(inputs, args) if c.lower() in fresh])
    where = [len(kept) + sum(x.lower() in fresh for x in inputs[:i]) if c.lower() in fresh
             else next(j for j, f in enumerate(kept) if f.name.lower() == c.lower()) for i, c in enumerate(inputs)]
    schema = T.StructType([*kept, *fields])
    width = len(kept)
    names = schema.fieldNames()
    arrow_types = [_ARROW[f.dataType] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in slices(batches):
            found = compute(*[batch.column(i) for i in where])
            columns = [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(found, arrow_types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *columns], names=names)

    return source.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller pieces, so that a task holds few texts at a time in forms that take more room.

    At the end, memory that Arrow keeps for later goes back to the system: the process may wait long for its next task.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


_ARROW = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.DoubleType(): pa.float64(),
          T.StringType(): pa.string(), T.BinaryType(): pa.binary(), T.BooleanType(): pa.bool_(),
          T.ArrayType(T.DoubleType()): pa.list_(pa.float64()), T.ArrayType(T.LongType()): pa.list_(pa.int64()),
          T.ArrayType(T.StringType()): pa.list_(pa.string())}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Cuts the lineage, so that lost executors cost no recomputation, and lets later
    passes read only the columns they need.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
