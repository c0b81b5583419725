"""Columns computed in Python, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_computed(
    df: DataFrame,
    source: str,
    name: str,
    kind: DataType,
    compute: Callable[[list], list],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``df`` (None: all) and a last one, computed from the column ``source``.

    ``compute`` gets the values of one batch and returns as many results.
    Rows stay where they are: nothing is shuffled.
    """
    keep = df.columns if keep is None else list(keep)
    kept = len(keep)

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_type = to_arrow_type(kind)
        for batch in batches:
            values = pa.array(compute(batch.column(kept).to_pylist()), arrow_type)
            columns = [batch.column(i) for i in range(kept)]
            yield pa.RecordBatch.from_arrays([*columns, values], [*keep, name])

    schema = StructType([*(df.schema[c] for c in keep), StructField(name, kind)])
    return df.select(*(df[c] for c in keep), df[source].alias(unused_name(df, "source"))).mapInArrow(computed, schema)
