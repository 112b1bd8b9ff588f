"""Run a Python function over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A run of visible characters: whatever lies between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handed over in groups of about this many bytes, so that memory
#: stays bounded when a batch holds very long texts.
GROUP_BYTES = 4 << 20


def words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row's id falls in the fold kept away from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def text_groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that take about ``GROUP_BYTES`` together, given each one's bytes."""
    start, ends = 0, np.cumsum(sizes)
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + GROUP_BYTES, "right")))
        yield start, stop
        start = stop


def map_texts(
    docs: DataFrame, text_col: str, compute: Callable[[list[bytes]], Iterable], added: str, carry: list[str]
) -> DataFrame:
    """``carry`` columns of ``docs`` plus the columns ``added`` (DDL) that ``compute`` makes.

    ``compute`` gets a list of whole texts as UTF-8 bytes (a null text as
    ``b""``) and returns one sequence for each added column.  A carried column
    that has the name of an added one is replaced by it.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in carry if c not in new.names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("binary").alias("_text_bytes"))
    if text_col in kept:
        source = source.drop("_text_bytes")
    schema = StructType([source.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            texts = batch.column(kept.index(text_col) if text_col in kept else len(kept)).cast(pa.binary())
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for start, stop in text_groups(sizes):
                found = compute([t or b"" for t in texts.slice(start, stop - start).to_pylist()])
                arrays = [batch.column(i).slice(start, stop - start) for i in range(len(kept))]
                arrays += [pa.array(v, type=target.field(len(kept) + i).type) for i, v in enumerate(found)]
                yield pa.RecordBatch.from_arrays(
                    [a.cast(f.type) if a.type != f.type else a for a, f in zip(arrays, target)], schema=target
                )

    return source.mapInArrow(run, schema)
