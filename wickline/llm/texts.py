"""Utilities for applying vectorized functions to a text column in size-bounded blocks."""

import itertools
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BLOCK_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_or_empty(column: str) -> Column:
    """Like `text_or_empty`, but safe to decode: invalid UTF-8 bytes become replacement characters."""
    return F.make_valid_utf8(text_or_empty(column))


def letter_words(text: str) -> list[str]:
    """Tokenize the text into lowercase runs of letters, including their combining marks."""
    return _WORD_PATTERN.findall(text.lower(), concurrent=False)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    block_size: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add the columns defined in `schema_ddl`, replacing any with the same names. Does not shuffle.

    `compute` receives the non-null strings or lists of `source` and returns one sequence per new column. It is called
    on about `block_size` bytes or elements at a time; longer values are never split. Other columns stay in the JVM.

    Spark's default 64 MB Arrow batches would be held in several off-heap copies, so the session's batch size limit
    is lowered to one block unless it is already configured.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, _BLOCK_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _iter_blocks(batch, block_size):
                results = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(block), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(results, fields=fields)
            _release_freed_memory()

    output_names = {name.lower() for name in schema.names}
    passthrough_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in output_names
    ]
    # The generator blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    return df.select(*passthrough_cols, F.inline(F.array(compute_udf(source))))


def _release_freed_memory() -> None:
    """Release unused Arrow memory, since reused Python workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_blocks(values: pa.Array, block_size: int) -> Iterator[pa.Array]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop = 1 + int(
            end_offsets.searchsorted(
                block_size + (end_offsets[start - 1] if start else 0)
            )
        )
        yield values[start:stop]
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null texts, plus offsets: text `i` is `data[offsets[i]:offsets[i + 1]]`."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts, stored as vocabulary indices so that each distinct word is processed once."""

    distinct: list
    numbers: np.ndarray
    offsets: np.ndarray


def dictionary_encode_words(texts: Iterable[Iterable]) -> EncodedWords:
    """Dictionary-encode tokenized texts. The word ids of text `i` are `numbers[offsets[i]:offsets[i + 1]]`."""
    word_to_id = defaultdict(itertools.count().__next__)
    word_ids, offsets = array("i"), [0]
    for words in texts:
        word_ids.fromlist(list(map(word_to_id.__getitem__, words)))
        offsets.append(len(word_ids))
    return EncodedWords(list(word_to_id), np.asarray(word_ids), np.array(offsets))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
