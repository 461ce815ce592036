"""Add columns computed from a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

# Characters of text that one call of a worker function gets at once; one
# longer text still goes alone and whole.
SLICE_CHARS = 4_000_000

Work = Callable[[list[str | None]], list[list]]


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns that a result is about to define, compared without case."""
    new = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in new])


def set_aside(docs: DataFrame, names: set[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` returns for ``docs``, with the columns of ``docs``.

    ``names`` are columns that ``work`` adds for itself. Columns of ``docs``
    with such names are out of its way meanwhile and come back unchanged.
    """
    own = [c for c in docs.columns if c.lower() in names]
    held = docs.withColumn("__own", F.struct(*own)).drop(*own) if own else docs
    return work(held).select(*[F.col("__own")[c].alias(c) if c in own else F.col(c) for c in docs.columns])


def slices(texts: pa.Array, most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes together."""
    start = total = 0
    sizes = pc.binary_length(texts).fill_null(0).to_pylist()
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(docs: DataFrame, text: str, fields: str, start: Callable[[], Work]) -> DataFrame:
    """Every row of ``docs`` with the columns of ``fields`` (a DDL string) added.

    ``start`` runs once per task and returns the function that turns a list of
    texts into one list of values per new column. No row moves between tasks.
    A column of ``docs`` that has the name of a new one is replaced.
    """
    new = T.StructType.fromDDL(fields)
    source = without(docs, [n for n in new.names if n.lower() != text.lower()])
    if text in new.names:
        raise ValueError(f"{text} is the input")
    schema = T.StructType(source.schema.fields + new.fields)
    at = source.columns.index(text)
    kinds = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for low, high in slices(batch.column(at)):
                part = batch.slice(low, high - low)
                made = work(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    part.columns + [pa.array(v, k) for v, k in zip(made, kinds)], names=schema.names)

    return source.mapInArrow(run, schema)
