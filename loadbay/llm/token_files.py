"""Store a corpus as a flat array of token ids, with Elias-Fano encoded document boundaries.

The array is split into parts, ordered by ``doc_id``:

``<part>.ids``
    Raw little-endian token ids: 2 bytes each if the vocabulary fits, otherwise 4.
``<part>.index``
    A header, the document boundary offsets, and the doc ids relative to the part's first doc id.
    Both sequences are Elias-Fano encoded, using about two bytes per document instead of sixteen.
``manifest/``
    A Parquet table listing each part and its global token offset. It is written last and lists
    only files from committed task attempts, so executor loss cannot corrupt the output.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadbay import storage
from loadbay.errors import SetupError
from loadbay.llm.elias_fano import EliasFano
from loadbay.llm.tasks import (
    slice_value_bytes,
    create_output_folder,
    release_memory,
    small_batches,
)
from loadbay.llm.tokenizing import Encoder, encoder_for
from loadbay.llm.words import iter_text_slices
from loadbay.operators.ordering import sort_balanced
from loadbay.sizing import MAX_SHUFFLE_TASKS
from loadbay.tasks import Batches, create_file, map_batches, open_file

_MAGIC = b"LBTOKEN1"

# Magic bytes, bytes per token id, number of leading documents with a null doc id, first doc id.
_HEADER = struct.Struct("<8sBIq")

_PART_SCHEMA = (
    "part_no int, name string, n_docs bigint, n_ids bigint, first_doc_id bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_TEXT_BYTES_PER_WRITE = 2 * 2**20
_DOCS_PER_READ = 1024


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, eos_id: int
) -> None:
    """Tokenize each text, append ``eos_id``, and write to a new folder in ``doc_id`` order.

    ``tokenizer_file`` is only needed on the driver. All rows are written, without truncation or
    deduplication. A null text is treated as empty and produces only ``eos_id``. Null ids sort
    first, and a hash of the text breaks ties between equal ids. Empty input produces an empty
    manifest. Other columns are not read.
    """
    spark = docs.sparkSession
    if not 0 <= eos_id < 2**32:
        raise SetupError("end_id must fit an unsigned 32-bit integer")
    definition = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    broadcast_definition = spark.sparkContext.broadcast(definition)
    location = create_output_folder(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            encoder = encoder_for(broadcast_definition.value)
            yield _write_part(
                chain([first_batch], batches), location, encoder, eos_id, id_type
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sorted_texts = sort_balanced(
        texts.withColumn("tie", F.xxhash64("text")), ["doc_id", "tie"]
    )
    # The unpartitioned window is safe: there is one part per sort task, so at most 200,000 rows.
    start = F.sum("n_ids").over(Window.orderBy("part_no")) - F.col("n_ids")
    parts = map_batches(sorted_texts, write_partition, _PART_SCHEMA).withColumn(
        "start", start
    )
    with small_batches(spark):
        parts.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Each part is read by a separate task.
    """
    location = storage.uri(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Batches) -> Batches:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield from TokenPart.open(f"{location}/{entry['name']}").batches(
                entry["start"]
            )

    n_tasks = min(max(1, manifest.count()), MAX_SHUFFLE_TASKS)
    return map_batches(
        manifest.repartitionById(n_tasks, "part_no"), read_partition, _DOCUMENT_SCHEMA
    )


@dataclass(frozen=True)
class TokenPart:
    """One part of the token array, with random access to its documents for training."""

    location: str
    id_type: np.dtype
    n_unnamed: int
    first_doc_id: int
    offsets: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def open(cls, location: str) -> "TokenPart":
        with open_file(f"{location}.index") as index:
            magic, id_bytes, n_null_ids, first_doc_id = _HEADER.unpack(
                index.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise SetupError(f"{location}.index is no token index")
            sequences = EliasFano.read(index), EliasFano.read(index)
        return cls(
            location, np.dtype(f"<u{id_bytes}"), n_null_ids, first_doc_id, *sequences
        )

    def __len__(self) -> int:
        return self.offsets.n_values - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at ``doc_index`` in this part."""
        return self._read_ids(*self.offsets.select(doc_index, 2).tolist())

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        doc_ids = self.doc_ids()
        for batch_start in range(0, len(self), _DOCS_PER_READ):
            n_docs = min(_DOCS_PER_READ, len(self) - batch_start)
            offsets = self.offsets.select(batch_start, n_docs + 1).astype(np.int64)
            ids = self._read_ids(offsets[0], offsets[-1]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[batch_start : batch_start + n_docs],
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": slice_value_bytes(ids, offsets - offsets[0]),
                }
            )

    def doc_ids(self) -> pa.Array:
        null_ids = pa.nulls(self.n_unnamed, pa.int64())
        n_non_null = self.doc_id_steps.n_values
        if not n_non_null:
            return null_ids
        relative_ids = self.doc_id_steps.select(0, n_non_null).view(np.int64)
        return pa.concat_arrays([null_ids, pa.array(relative_ids + self.first_doc_id)])

    def _read_ids(self, start: int, end: int) -> np.ndarray:
        id_bytes = self.id_type.itemsize
        with open_file(f"{self.location}.ids") as ids_file:
            buffer = ids_file.read_at((end - start) * id_bytes, start * id_bytes)
        return np.frombuffer(buffer, self.id_type, count=end - start)


def _write_part(
    batches: Batches, folder: str, encoder: Encoder, eos_id: int, id_type: np.dtype
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{storage.new_id()}"
    lengths, doc_id_chunks = [[0]], []
    with create_file(f"{folder}/{name}.ids") as ids_file:
        for batch in batches:
            doc_id_chunks.append(np.array(batch["doc_id"].drop_null()))
            for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_WRITE):
                ids, end_offsets = encoder.encode(batch["text"][row_slice])
                ids_file.write(np.insert(ids.astype(id_type), end_offsets, eos_id))
                lengths.append(np.diff(end_offsets, prepend=0) + 1)
            release_memory()

    offsets = np.cumsum(np.concatenate(lengths))
    doc_ids = np.concatenate(doc_id_chunks)
    n_docs = len(offsets) - 1
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else None
    header = _HEADER.pack(
        _MAGIC, id_type.itemsize, n_docs - len(doc_ids), first_doc_id or 0
    )
    with create_file(f"{folder}/{name}.index") as index:
        index.write(header)
        index.write(EliasFano.encode(offsets).to_bytes())
        index.write(
            EliasFano.encode((doc_ids - doc_ids[:1]).view(np.uint64)).to_bytes()
        )
    return pa.record_batch(
        {
            "part_no": pa.array([partition_id], pa.int32()),
            "name": [name],
            "n_docs": [n_docs],
            "n_ids": offsets[-1:],
            "first_doc_id": pa.array([first_doc_id], pa.int64()),
        }
    )
