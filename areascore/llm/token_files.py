"""Store a tokenized corpus in seekable zstandard files with random access to each document.

Documents are encoded and compressed map-side, so only compressed frames are shuffled. Each task
then writes one range of document ids. See :mod:`areascore.llm.seekable` for the file format.

Files are written under a temporary name and renamed when complete. Retries are idempotent: a
retried task writes the same bytes under the same name. The output is committed once the manifest
lists its files. Executors access the folder through ``pyarrow.fs``, so it may be on a shared disk,
HDFS, S3 or GCS.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, count, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areascore.functions.arrays import constant_array
from areascore.llm.corpus import materialize_text_pass, iter_text_chunks, select_texts
from areascore.llm.seekable import SeekableReader, SeekableWriter, checksum
from areascore.llm.tokenizing import worker_encoder
from areascore.runtime.folders import HadoopFolder
from areascore.runtime.limits import SHUFFLE_PARTITIONS

MANIFEST = "manifest.parquet"
STARTED_MARKER = "_STARTED"
MANIFEST_SCHEMA = (
    "part long, file string, first_doc_id long, last_doc_id long, n_documents long, "
    "start long, n_tokens long"
)
FRAME_SCHEMA = "part int, doc_id long, frame binary, plain_size long, checksum long"
ENCODE_BATCH_BYTES = 4 * 2**20
IDS_PER_READ_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    max_file_bytes: int = 2**28,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Returns the manifest: one row per file, with its document id range, ``start`` token offset and
    token count. ``folder`` must pass :func:`reserve_folder`. A null or empty text is encoded as
    just ``end_id``. Rows that share an id are written as separate, adjacent frames. An empty corpus
    produces an empty manifest. See :mod:`areascore.llm.corpus` for other edge cases.
    """
    spark = docs.sparkSession
    target = reserve_folder(spark, folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    boundaries = _compute_id_boundaries(texts)
    encode_frames = partial(
        _encode_frames,
        definition=definition,
        end_id=end_id,
        id_type=id_type,
        cuts=boundaries,
    )
    frames = texts.mapInArrow(encode_frames, FRAME_SCHEMA).repartitionById(
        len(boundaries) + 1, "part"
    )
    sorted_frames = frames.drop("part").sortWithinPartitions("doc_id", "checksum")
    write_partition = partial(
        _write_part, uri=target.uri, id_type=id_type, max_file_bytes=max_file_bytes
    )
    files = materialize_text_pass(
        sorted_frames.mapInArrow(write_partition, MANIFEST_SCHEMA)
    )

    # Only one row per shuffle partition is collected to the driver.
    token_counts = dict(files.groupBy("part").agg(F.sum("n_tokens")).collect())
    part_offsets = accumulate(
        (token_counts.get(part, 0) for part in range(len(boundaries))), initial=0
    )
    part_start = F.get(
        constant_array(list(part_offsets), "bigint"), F.col("part").cast("int")
    )
    manifest = files.withColumn("start", part_start + F.col("start"))
    temp_name = f"_{uuid4().hex}.unfinished"
    manifest.write.parquet(f"{target.path}/{temp_name}")
    target.move(temp_name, MANIFEST)
    return read_manifest(spark, folder)


def reserve_folder(spark: SparkSession, folder: str) -> HadoopFolder:
    """Reserve a folder with a marker file. It must be empty or marked by an incomplete run."""
    target = HadoopFolder(spark, folder)
    if not (names := target.names()):
        target.touch(STARTED_MARKER)
    elif MANIFEST in names or STARTED_MARKER not in names:
        raise FileExistsError(f"{folder} holds finished token files or something else")
    return target


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest committed by :func:`write_token_files`."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{HadoopFolder(spark, folder).path}/{MANIFEST}"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``doc_ids`` is given, only their frames
    are fetched and decompressed, and unknown ids are ignored. A corrupt frame fails the read.
    """
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    read_partition = partial(
        _read_files, uri=HadoopFolder(spark, folder).uri, wanted=requested_ids
    )
    partition_id = F.col("part").cast("int")
    files = read_manifest(spark, folder).repartitionById(
        SHUFFLE_PARTITIONS.get(spark), partition_id
    )
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _compute_id_boundaries(texts: DataFrame) -> np.ndarray:
    """Return ``doc_id`` boundaries that split the corpus into one range per shuffle partition."""
    n_partitions = max(2, SHUFFLE_PARTITIONS.get(texts.sparkSession))
    quantiles = constant_array(
        [part / n_partitions for part in range(1, n_partitions)], "double"
    )
    boundaries = texts.agg(
        F.percentile_approx("doc_id", quantiles, 20 * n_partitions)
    ).first()[0]
    return np.array(boundaries or [], np.int64)


def _encode_frames(
    batches: Iterable[pa.RecordBatch],
    definition: str,
    end_id: int,
    id_type: np.dtype,
    cuts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    compressor = zstandard.ZstdCompressor(level=1)
    end_bytes = np.array([end_id], id_type).tobytes()
    for chunk in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
        encoder = encoder or worker_encoder(definition)
        ids, bounds = encoder.encode(chunk["text"])
        ids = ids.astype(id_type)
        payloads = [
            ids[start:stop].tobytes() + end_bytes
            for start, stop in pairwise(bounds.tolist())
        ]
        doc_ids = chunk["doc_id"].to_numpy()
        # Spread a skewed doc_id across all the partitions that its rows span.
        first_part, last_part = (
            np.searchsorted(cuts, doc_ids, side) for side in ("left", "right")
        )
        partition_ids = first_part + TaskContext.get().partitionId() % (
            last_part - first_part + 1
        )
        yield pa.record_batch(
            {
                "part": partition_ids.astype(np.int32),
                "doc_id": doc_ids,
                "frame": [compressor.compress(payload) for payload in payloads],
                "plain_size": [len(payload) for payload in payloads],
                "checksum": [checksum(payload) for payload in payloads],
            }
        )


def _write_part(
    batches: Iterable[pa.RecordBatch], uri: str, id_type: np.dtype, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write sorted frames and yield a manifest row per file, with a partition-local ``start``."""
    fs, folder = FileSystem.from_uri(uri)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    partition_id = TaskContext.get().partitionId()
    start = 0
    for file_index, first_row in zip(count(), rows):
        fs.create_dir(folder)
        name = f"tokens-{partition_id:06d}-{file_index:04d}.zst"
        temp_path = f"{folder}/_{uuid4().hex}.unfinished"
        n_documents = n_tokens = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            writer = SeekableWriter(stream, id_type.itemsize)
            for doc_id, frame, payload_size, payload_checksum in chain(
                [first_row], rows
            ):
                writer.append(doc_id, frame, payload_size, payload_checksum)
                n_documents += 1
                n_tokens += payload_size // id_type.itemsize
                if stream.tell() >= max_file_bytes:
                    break
            writer.finish()
        fs.move(temp_path, f"{folder}/{name}")
        doc_stats = {
            "first_doc_id": first_row[0],
            "last_doc_id": doc_id,
            "n_documents": n_documents,
        }
        entry = {
            "part": partition_id,
            "file": name,
            **doc_stats,
            "start": start,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])
        start += n_tokens


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        if wanted is not None:
            index = np.searchsorted(wanted, entry["first_doc_id"])
            if index == len(wanted) or wanted[index] > entry["last_doc_id"]:
                continue
        with fs.open_input_file(f"{folder}/{entry['file']}") as stream:
            yield from _read_frames(
                SeekableReader(stream, stream.size()), entry["start"], wanted
            )


def _read_frames(
    reader: SeekableReader, token_offset: int, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    frames = np.arange(len(reader.doc_ids))
    if wanted is not None:
        frames = frames[np.isin(reader.doc_ids, wanted)]
    batch_starts = (
        np.flatnonzero(np.diff(reader.starts[frames] // IDS_PER_READ_BATCH)) + 1
    )
    for batch_frames in np.split(frames, batch_starts):
        payloads = [reader.ids(frame).astype("<u4").tobytes() for frame in batch_frames]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[batch_frames],
                "start": token_offset + reader.starts[batch_frames],
                "n_tokens": reader.starts[batch_frames + 1]
                - reader.starts[batch_frames],
                "ids": pa.array(payloads, pa.binary()),
            }
        )
