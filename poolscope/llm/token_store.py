"""On-disk store of token ids, compressed per document with a shared zstandard dictionary.

Per-document compression allows random access, and the dictionary offsets the poor compression
ratio of short documents. A store is a directory containing two Parquet tables:

``pages``     About 64 KB of documents per row, sorted by ``shard`` and ``doc_id``. ``frames``
              holds the concatenated zstandard frames and ``offsets`` their start positions. Each
              frame contains one document's token ids as little-endian unsigned integers. Each
              page references the dictionary by its SHA-256.
``manifest``  A single row with the dictionary, the token id width, the tokenizer's SHA-256 and
              each shard's token offset. It is written last, so a store without it is incomplete.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.arrays import to_list_array, numbers, group_offsets, find_runs
from poolscope.llm.chunks import LibraryTokenizer
from poolscope.llm.frames import id_range_bucket, drop_null_ids, with_computed_columns
from poolscope.llm.text import Texts, slice_batches

PAGE_BYTES = 64 << 10
ENCODE_BYTES = 8 << 20
_PAGES_DDL = (
    "shard int, first_doc_id long, last_doc_id long, start_in_shard long, dictionary_sha256 string,"
    " doc_ids array<long>, n_tokens array<long>, offsets array<long>, frames binary"
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    special_as_text: bool = False,
    docs_per_shard: int = 2048,
    dictionary_docs: int = 2000,
    short_text_bytes: int = 8192,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
) -> "TokenStore":
    """Tokenize each text in full, append ``end_id`` and write a new store to ``path``.

    The dictionary targets short documents, so it is trained on up to ``dictionary_docs`` complete
    texts of at most ``short_text_bytes`` each, sampled by a hash of ``doc_id``. It is empty if the
    sample has fewer than ten texts or under 10 KB of ids. Only compressed frames are shuffled.

    Null or empty text is stored as just ``end_id``. Rows with a null id are dropped, rows with the
    same id are all stored consecutively, other columns are ignored, and empty input gives an empty
    store. Even a very long text is encoded by a single task, using many times its size in memory.
    """
    spark = docs.sparkSession
    docs = drop_null_ids(docs.select("doc_id", "text"))
    tokenizer = LibraryTokenizer(tokenizer_path, special_as_text)
    id_bytes = 2 if max(tokenizer.max_id, end_id) < 1 << 16 else 4

    def make_serializer():
        encoder = tokenizer.encoder()

        def serialize(texts: pa.Array) -> dict:
            encoded = encoder.encode(texts)
            offsets = encoded.text_ids
            token_ids = np.insert(
                encoded.ids.astype(f"<u{id_bytes}"), offsets[1:], end_id
            )
            counts = np.diff(offsets) + 1
            packed = Texts(token_ids.view(np.uint8), id_bytes * group_offsets(counts))
            return {"n_tokens": counts, "packed": packed.to_arrow()}

        return serialize

    sample_df = docs.filter(F.octet_length("text") <= short_text_bytes)
    sample_df = sample_df.orderBy(F.xxhash64("doc_id"), "text").limit(dictionary_docs)
    sample_df = with_computed_columns(
        sample_df, ["text"], make_serializer, "packed binary", ["text"]
    )
    dictionary = _train_dictionary(
        sorted(sample_df.toArrow()["packed"].to_pylist()), dictionary_bytes, level
    )
    digest = hashlib.sha256(dictionary).hexdigest()

    def make_compressor():
        serialize = make_serializer()
        compress = zstandard.ZstdCompressor(
            level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        ).compress

        def compress_batch(texts: pa.Array) -> dict:
            columns = serialize(texts)
            frames = map(compress, numbers(columns["packed"]))
            return columns | {"frame": pa.array(frames, pa.binary())}

        return compress_batch

    output_ddl = "n_tokens long, frame binary"
    (
        with_computed_columns(
            docs, ["text"], make_compressor, output_ddl, ["text"], ENCODE_BYTES
        )
        .withColumn("shard", id_range_bucket(docs, docs_per_shard))
        .repartition("shard")
        .sortWithinPartitions("doc_id", "frame")
        .mapInArrow(lambda batches: _paginate(batches, digest), _PAGES_DDL)
        .write.option("parquet.block.size", 16 << 20)
        .parquet(f"{path}/pages", compression="none")
    )

    # Safe to collect: one row per shard, and ``id_range_bucket`` bounds the number of shards.
    pages_df = spark.read.schema(_PAGES_DDL).parquet(f"{path}/pages")
    tokens_per_page = F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    tokens_by_shard = dict(
        pages_df.groupBy("shard").agg(F.sum(tokens_per_page)).collect()
    )
    shard_sizes = [
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=0) + 1)
    ]
    manifest = {
        "dictionary": dictionary,
        "id_bytes": id_bytes,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(tokenizer.definition.encode()).hexdigest(),
        "shard_starts": group_offsets(shard_sizes).tolist(),
    }
    spark.createDataFrame(pa.Table.from_pylist([manifest])).write.parquet(
        f"{path}/manifest"
    )
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a fully written token store."""

    def __init__(self, spark: SparkSession, path: str):
        self.manifest = spark.read.parquet(f"{path}/manifest").first().asDict()
        self.pages = spark.read.schema(_PAGES_DDL).parquet(f"{path}/pages")

    def read(
        self, doc_ids: Sequence[int] | None = None, packed: bool = False
    ) -> DataFrame:
        """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        If ``doc_ids`` is given, only pages that may contain them are read, and only matching frames
        are decompressed. If ``packed`` is true, ``ids`` is binary (little-endian uint32) instead of
        an array. A corrupt frame or a dictionary mismatch fails the job.
        """
        pages_df, requested_ids = self.pages, None
        if doc_ids is not None:
            requested_ids = [int(doc_id) for doc_id in doc_ids]
            requested_ids_col = F.lit(requested_ids).cast("array<bigint>")
            pages_df = pages_df.filter(
                (F.col("last_doc_id") >= min(requested_ids, default=0))
                & (F.col("first_doc_id") <= max(requested_ids, default=0))
                & F.arrays_overlap("doc_ids", requested_ids_col)
            )
        manifest = self.manifest
        return pages_df.mapInArrow(
            lambda batches: _decompress_pages(batches, manifest, requested_ids, packed),
            f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
        )


def _train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary capped at ``max_bytes`` and at a tenth of the total sample size.

    Returns an empty dictionary if there is too little training data.
    """
    max_bytes = min(max_bytes, sum(map(len, samples)) // 10)
    if len(samples) < 10 or max_bytes < 1024:
        return b""
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=6, level=level
    ).as_bytes()


def _paginate(
    batches: Iterator[pa.RecordBatch], digest: str
) -> Iterator[pa.RecordBatch]:
    """Group frames into ``_PAGES_DDL`` rows. The input must be sorted and contain whole shards."""
    tokens_written: dict[int, int] = {}
    for batch in batches:
        shards, doc_ids, n_tokens = (
            numbers(batch[name]) for name in ("shard", "doc_id", "n_tokens")
        )
        frames = Texts.of(batch["frame"])
        first_rows, n_docs = find_runs(shards, frames.offsets[:-1] // PAGE_BYTES)
        page_starts = []
        for shard, count in zip(
            shards[first_rows].tolist(), np.add.reduceat(n_tokens, first_rows).tolist()
        ):
            page_starts.append(tokens_written.get(shard, 0))
            tokens_written[shard] = page_starts[-1] + count
        yield pa.record_batch(
            {
                "shard": shards[first_rows],
                "first_doc_id": doc_ids[first_rows],
                "last_doc_id": doc_ids[first_rows + n_docs - 1],
                "start_in_shard": page_starts,
                "dictionary_sha256": [digest] * len(first_rows),
                "doc_ids": to_list_array(n_docs, doc_ids),
                "n_tokens": to_list_array(n_docs, n_tokens),
                "offsets": to_list_array(
                    n_docs,
                    frames.offsets[:-1] - frames.offsets[first_rows].repeat(n_docs),
                ),
                "frames": Texts(
                    frames.data, frames.offsets[[*first_rows, -1]]
                ).to_arrow(),
            }
        )


def _decompress_pages(
    batches: Iterator[pa.RecordBatch],
    manifest: dict,
    requested_ids: list[int] | None,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    dictionary = bytes(manifest["dictionary"])
    shard_starts = np.array(manifest["shard_starts"])
    digest = hashlib.sha256(dictionary).hexdigest()
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for pages in slice_batches(batches, columns=["frames"]):
        if set(pages["dictionary_sha256"].to_pylist()) != {digest}:
            raise ValueError(
                "a page was compressed with another dictionary than the manifest's"
            )
        doc_ids, n_tokens, offsets = (
            numbers(pages[name].flatten())
            for name in ("doc_ids", "n_tokens", "offsets")
        )
        n_docs, frames = numbers(pages["doc_ids"].value_lengths()), Texts.of(
            pages["frames"]
        )
        token_offsets = group_offsets(n_tokens)[:-1]
        page_starts = shard_starts[numbers(pages["shard"])] + numbers(
            pages["start_in_shard"]
        )
        doc_starts = token_offsets + np.repeat(
            page_starts - token_offsets[group_offsets(n_docs)[:-1]], n_docs
        )
        frame_offsets = np.append(
            offsets + np.repeat(frames.offsets[:-1], n_docs), len(frames.data)
        )

        doc_mask = (
            np.ones(len(doc_ids), bool)
            if requested_ids is None
            else np.isin(doc_ids, requested_ids)
        )
        spans = (
            span
            for span, is_selected in zip(pairwise(frame_offsets.tolist()), doc_mask)
            if is_selected
        )
        decompressed = b"".join(
            decompress(frames.data[start:end]) for start, end in spans
        )
        token_ids = np.frombuffer(decompressed, f"<u{manifest['id_bytes']}").astype(
            "<i4"
        )
        counts = n_tokens[doc_mask]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_mask],
                "start": doc_starts[doc_mask],
                "n_tokens": counts,
                "ids": (
                    Texts(
                        token_ids.view(np.uint8), 4 * group_offsets(counts)
                    ).to_arrow()
                    if packed
                    else to_list_array(counts, token_ids)
                ),
            }
        )
