"""Vectorized text processing on Arrow batches, avoiding per-word and per-character Python overhead."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's working memory is a few dozen times the batch size. An oversized text is never split; it ends its batch.
BATCH_BYTES = 2 * 1024 * 1024

Columns = Mapping[str, np.ndarray | pa.Array | list]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    batch_fn: Callable[[pa.Array], Columns],
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `batch_fn` to Arrow batches of `input_col`.

    Only `input_col` is serialized from the JVM to the Python workers.
    """
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def compute_batch(values: pa.Array) -> pa.Array:
        return _to_record_batch(batch_fn(values), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    batch_udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    struct_name = spark_schema.names[0]
    return df.withColumn(struct_name, batch_udf(input_col)).withColumns(
        {name: F.col(struct_name)[name] for name in spark_schema.names}
    )


def map_batches(
    df: DataFrame, schema: str, batch_fn: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Apply `batch_fn` to each Arrow batch of `df`, producing any number of rows with the given `schema`."""
    spark_schema, arrow_schema = _prepare_schemas(df, schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(batch_fn(batch), arrow_schema) for batch in batches)

    return df.mapInArrow(map_partition, spark_schema)


def _prepare_schemas(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its class definition. Each worker loads it once and reuses it and its caches across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each group's start offset plus the final end offset, given the sizes of consecutive groups."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def compute_histograms(
    group_ids: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix of counts for each (group, bin) pair."""
    return np.bincount(
        group_ids * shape[1] + bins, minlength=shape[0] * shape[1]
    ).reshape(shape)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(counts), pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch: flattened `ids` into `vocabulary`, with word `counts` per text."""

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def looked_up(self, known_words: list[str]) -> np.ndarray:
        """Return each word's index in `known_words`, or `len(known_words)` if it is out of vocabulary."""
        indices = pc.index_in(
            self.vocabulary, pa.array(known_words, self.vocabulary.type)
        )
        return indices.fill_null(len(known_words)).to_numpy()[self.ids]


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return WordBatch(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.diff(group_offsets(is_nonempty)[token_lists.offsets.to_numpy()]),
    )


_ALPHANUMERIC_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


def split_plain_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts into runs of alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    data, offsets = utf8_bytes(texts)
    normalized = data.tobytes().translate(_ALPHANUMERIC_TABLE)
    return split_words(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
        )
    )


def factorize_rows(columns: Iterator[np.ndarray]) -> np.ndarray:
    """Assign a zero-based code to each distinct row of non-negative integer columns, with no risk of hash collisions."""
    codes = next(columns).astype(np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 2**63:
            codes = _dictionary_encode(codes)
        codes = codes * base + column
    return _dictionary_encode(codes)


def _dictionary_encode(codes: np.ndarray) -> np.ndarray:
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
