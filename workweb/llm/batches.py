"""Running a Python function over the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
}

#: Texts are handed over in groups of about this many bytes; one longer text is a group of its own.
GROUP_BYTES = 4 << 20


def texts_of(docs: DataFrame) -> DataFrame:
    """doc_id and text alone, with null texts empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with texts of about GROUP_BYTES each."""
    begin = held = 0
    for i, size in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
        if held and held + size > GROUP_BYTES:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < len(batch):
        yield batch.slice(begin)


def map_texts(docs: DataFrame, function: Callable[[Sequence[str]], dict], columns: dict[str, str]) -> DataFrame:
    """doc_id with the ``columns`` (name to type) that ``function`` makes of each group of texts.

    ``function`` returns one value per text and column.  Groups are bounded by
    their bytes, so a worker's memory doesn't grow with the length of texts.
    The ids pass through as they are, null or not, and rows keep their partition.
    """
    rows = texts_of(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (group for whole in batches for group in _groups(whole)):
            made = function(batch.column("text").to_pylist())
            arrays = [v if isinstance(v := made[c], pa.Array) else pa.array(v, _ARROW[t]) for c, t in columns.items()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *columns])

    made = ", ".join(f"`{c}` {t}" for c, t in columns.items())
    fields = [rows.schema["doc_id"], *T.StructType.fromDDL(made).fields]
    return rows.mapInArrow(run, T.StructType(fields))
