"""What the text operators share: the word rule and a pass over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What separates words: space, tab, line feed, vertical tab, form feed and
#: carriage return.  ``bytes.split()`` cuts UTF-8 text at exactly these.
WORD_SPACE = " \t\n\v\f\r"

#: Bytes of text that a task's Python step takes at once.
CHUNK_BYTES = 4 << 20


def in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``CHUNK_BYTES`` of text; a longer text stays whole."""
    for batch in batches:
        start = total = 0
        for i, size in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            if i > start and total + size > CHUNK_BYTES:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(docs: DataFrame, text_column: str, compute: Callable[[list[str]], Sequence[pa.Array]],
              schema: str, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``compute`` to lists of whole texts, a few megabytes at a time.

    ``compute`` gets texts (null: empty) and returns one Arrow array for each
    column of ``schema``, in its order.  The result has these columns and
    ``row``, a struct of the columns ``keep`` (all, if none are named), so
    that their names never clash.
    """
    rows = docs.select(F.struct(*(docs[c] for c in keep or docs.columns)).alias("row"),
                       F.coalesce(docs[text_column], F.lit("")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            made = compute(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *made], names=names)

    added = StructType.fromDDL(schema)
    names = ["row", *added.names]
    return rows.mapInArrow(run, StructType([rows.schema["row"], *added]))
