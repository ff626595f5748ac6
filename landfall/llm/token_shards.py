"""Write a corpus as binary token shards in training order.

Documents are terminated with the end id and concatenated in a pseudorandom order seeded by the key. The resulting
token stream is split into fixed-length sequences, and a keyed Feistel permutation assigns each sequence a *slot*, its
position in training order. A shard covers a range of slots and stores only their token ids, so slot s starts at byte
``s % shard_sequences * stride`` of shard ``s // shard_sequences``. A trainer can therefore read sequentially and
resume from just a slot number.

The output folder contains ``layout.json``, ``shard-<number>.bin`` and, under ``index``, one Parquet table per wave of
shards. Executors write the shards through ``pyarrow.fs``, so the folder must be accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import to_list_array, lengths_to_offsets, to_byte_buffer
from landfall.llm.feistel import permute
from landfall.llm.frames import settle, load_or_compute
from landfall.llm.pieces import PieceModel
from landfall.llm.tape import compute_bucket_offsets, assign_buckets
from landfall.sources import files

_INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, doc_ids array<long>, crc32 long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. ``corpus`` is a digest of the document ids and tokens."""

    sequence_length: int
    shard_sequences: int
    id_type: str
    end_id: int
    key: int
    tokens: int
    corpus: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def slots(self, shard: int) -> range:
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.sequences),
        )


def write_token_shards(
    docs: DataFrame,
    model: PieceModel,
    folder: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    waves: int = 2,
) -> DataFrame:
    """Tokenise ``docs``, write the shards and return an index with one row per sequence.

    Each row has the ``slot``, the position in the token stream (``sequence``), ``shard``, ``byte_offset``,
    ``n_tokens``, the ordered ``doc_ids`` and a ``crc32`` checksum. Only the last sequence of the stream is padded,
    using the end id. The output depends on the rows and the key, not on row order or partitioning.

    Shards are written in ``waves`` to limit how much is shuffled at once and to let an interrupted job skip completed
    waves. Raises ``FileExistsError`` if ``folder`` is non-empty and has no matching layout.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null id are written like any other. Long
    texts span multiple sequences. If there are no tokens, no shards are written and the index is empty.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError(
            "sequence_length, shard_sequences and waves must be at least 1"
        )
    spark = docs.sparkSession
    encoded = docs.select(F.col("doc_id").cast("long"), model.packed_ids().alias("ids"))
    n_tokens = (F.length("ids") / model.id_type.itemsize).cast("long")
    hashed = encoded.withColumns(
        {"size": n_tokens, "draw": F.xxhash64(F.lit(key), "doc_id", "ids")}
    )
    bucketed = settle(assign_buckets(hashed, ["doc_id"]))
    total_tokens, digest = bucketed.agg(F.sum("size"), F.bit_xor("draw")).first()
    layout = ShardLayout(
        sequence_length,
        shard_sequences,
        model.id_type.str,
        model.end_id,
        key,
        total_tokens or 0,
        digest or 0,
    )

    layout_path = files.join(folder, "layout.json")
    if not files.list_names(spark, folder):
        files.write_json_atomic(spark, layout_path, asdict(layout))
    elif not files.exists(spark, layout_path) or files.read_json(
        spark, layout_path
    ) != asdict(layout):
        raise FileExistsError(
            f"{folder} holds something other than these shards; choose another output"
        )

    fragments = _split_into_fragments(
        bucketed.join(settle(compute_bucket_offsets(bucketed)), "bucket"), layout
    )
    write_partition = partial(
        _write_shard, folder=files.to_uri(spark, folder), layout=layout
    )
    shards_per_wave = max(1, math.ceil(layout.shards / waves))

    def write_wave(first_shard: int) -> DataFrame:
        partition_id = (F.expr(f"slot div {shard_sequences}") - first_shard).cast("int")
        partitioned = fragments.filter(
            partition_id.between(0, shards_per_wave - 1)
        ).repartitionById(shards_per_wave, partition_id)
        index_path = files.join(
            folder, "index", f"shards-{first_shard}-{first_shard + shards_per_wave - 1}"
        )
        return load_or_compute(
            spark,
            index_path,
            lambda: partitioned.mapInArrow(write_partition, _INDEX_SCHEMA),
        )

    return reduce(
        DataFrame.union,
        map(write_wave, range(0, max(layout.shards, 1), shards_per_wave)),
    )


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Meant for trainers; does not require Spark."""
    fs, root = FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/layout.json") as layout_file:
        layout = ShardLayout(**json.loads(layout_file.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        slots = layout.slots(shard)
        with fs.open_input_file(_shard_path(root, shard)) as shard_file:
            for slot in range(max(first_slot, slots.start), slots.stop):
                yield np.frombuffer(
                    shard_file.read_at(
                        layout.stride, (slot - slots.start) * layout.stride
                    ),
                    layout.id_type,
                )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"


def _split_into_fragments(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries. Each fragment has a ``slot``, a ``position`` in it and token ``ids``."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.id_type).itemsize
    docs_with_offsets = docs.filter("size > 0").withColumn(
        "at", F.col("bucket_start") + F.col("in_bucket")
    )

    def build_fragment(sequence):
        start = F.greatest("at", sequence * seq_len)
        end = F.least(F.col("at") + F.col("size"), (sequence + 1) * seq_len)
        ids = F.col("ids").substr(
            ((start - F.col("at")) * itemsize + 1).cast("int"),
            ((end - start) * itemsize).cast("int"),
        )
        return F.struct(
            sequence.alias("sequence"),
            (start % seq_len).alias("position"),
            ids.alias("ids"),
        )

    spanned_sequences = F.expr(
        f"sequence(at div {seq_len}, (at + size - 1) div {seq_len})"
    )
    fragments = docs_with_offsets.select(
        "doc_id", F.inline(F.transform(spanned_sequences, build_fragment))
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permute(batch["sequence"].to_numpy(), layout.sequences, layout.key)
            yield batch.set_column(1, "slot", pa.array(slots))

    return fragments.mapInArrow(
        assign_slots, "doc_id long, slot long, position long, ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Atomically write a partition's fragments as one shard and yield its index rows. Task retries are idempotent."""
    seq_len, fragment_keys = layout.sequence_length, []
    tokens = np.full(layout.shard_sequences * seq_len, layout.end_id, layout.id_type)
    for batch in batches:
        data, offsets = to_byte_buffer(batch["ids"])
        ids = data.view(layout.id_type)
        offsets = offsets // tokens.itemsize
        dest_offsets = (
            batch["slot"].to_numpy() % layout.shard_sequences * seq_len
            + batch["position"].to_numpy()
        )
        for dest_offset, start, end in zip(
            dest_offsets.tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            tokens[dest_offset : dest_offset + end - start] = ids[start:end]
        fragment_keys += zip(
            *(batch[name].to_pylist() for name in ("slot", "position", "doc_id"))
        )
    if not fragment_keys:
        return

    fragment_keys.sort()
    shard = fragment_keys[0][0] // layout.shard_sequences
    slots = np.array(layout.slots(shard))
    rows = tokens.reshape(-1, seq_len)[: len(slots)]
    fs, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as shard_file:
        shard_file.write(pa.py_buffer(rows))
    fs.move(temp_path, _shard_path(root, shard))

    sequences = permute(slots, layout.sequences, layout.key, inverse=True)
    fragments_per_slot = np.bincount([slot - slots[0] for slot, _, _ in fragment_keys])
    yield pa.record_batch(
        {
            "slot": slots,
            "sequence": sequences,
            "shard": np.full(len(slots), shard),
            "byte_offset": (slots - slots[0]) * layout.stride,
            "n_tokens": np.minimum(layout.tokens - sequences * seq_len, seq_len),
            "doc_ids": to_list_array(
                pa.array([doc_id for _, _, doc_id in fragment_keys], pa.int64()),
                lengths_to_offsets(fragments_per_slot),
            ),
            "crc32": np.array([zlib.crc32(row) for row in rows]),
        }
    )
