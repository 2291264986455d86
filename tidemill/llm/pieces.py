"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

SentencePiece replaces each space with the marker '▁'. If no piece has a marker after another
character, no piece crosses a word boundary, and a text's ids are the concatenated ids of its
marker-prefixed words (chunks). Each distinct chunk is therefore tokenized once, and its ids are
joined back to the positions where it occurs.

The join is map-side, so no text is shuffled. The most frequent chunks in the corpus are broadcast
as a size-bounded lookup table, and each batch tokenizes the chunks missing from that table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemill.llm.frames import reads_columns
from tidemill.llm.tasks import slice_batches
from tidemill.llm.vocabularies import read_tokenizer_file
from tidemill.llm.words import utf8
from tidemill.operators.columns import select_once

_WORD_BOUNDARY_MARKER = "▁"
_WORD_BOUNDARY_MARKER_BYTES = _WORD_BOUNDARY_MARKER.encode()

# Appending this protobuf field to a model overrides its normalizer: no character map, no leading
# marker, no trimming. Chunks come from text that is already normalized.
_NO_NORMALIZATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

# Limits each row of the broadcast table to 168 bytes; a typical row takes about 35.
_MAX_TABLE_CHUNK_BYTES = 32

# Larger batches contain more duplicate chunks, so per-batch deduplication saves more work.
_BATCH_BYTES = 1 << 22


@reads_columns("text")
def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_begin: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
    table_rows: int = 500_000,
) -> DataFrame:
    """Add token `ids` matching sentencepiece's encoding of each full `text`, without sampling.

    `round_trip` also adds `decoded_text`, as in `decode_pieces`, in the same Python worker. At most
    `table_rows` chunks are broadcast, which only affects performance. If the model has pieces that
    cross word boundaries, each text is treated as a single chunk.

    A null text is encoded as an empty string, yielding only the requested BOS and EOS ids.
    Duplicate rows are all encoded, and empty input gives empty output. Other columns are preserved
    unless they share a name with an output column.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(
        _load_model(read_tokenizer_file(docs.sparkSession, model_path))
    )
    processor = SentencePieceProcessor(model_proto=broadcast_model.value[0])
    bos_ids = [processor.bos_id()] * add_begin
    eos_ids = [processor.eos_id()] * add_end
    if -1 in bos_ids + eos_ids:
        raise ValueError("the model lacks the begin or end id that was asked for")
    broadcast_lookup = sc.broadcast(
        _find_frequent_chunks(docs, broadcast_model, table_rows)
    )

    @F.arrow_udf("ids array<int>, decoded_text string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunker = None
        for texts in slice_batches(batches, _BATCH_BYTES):
            chunker = chunker or Chunker(*broadcast_model.value)
            ids = chunker.encode(texts, broadcast_lookup.value)
            decoded = (
                chunker.decode(ids) if round_trip else pa.nulls(len(ids), pa.string())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded_text"])

    bos_col, eos_col = (F.lit(ids).cast("array<int>") for ids in (bos_ids, eos_ids))
    return select_once(docs, "*", encoded=encode(utf8("text"))).select(
        *docs.columns,
        F.concat(bos_col, "encoded.ids", eos_col).alias("ids"),
        *["encoded.decoded_text"] * round_trip,
    )


@reads_columns("ids")
def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add `decoded_text` by decoding each row's `ids` with sentencepiece.

    BOS and EOS ids produce no text. The result is null if the array is null, or contains a null or
    an out-of-vocabulary id. Rows are decoded independently, without a shuffle. Other columns are
    preserved unless named `decoded_text`.
    """
    spark = encoded.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        _load_model(read_tokenizer_file(spark, model_path))
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Chunker(*broadcast_model.value).decode, batches)

    return select_once(encoded, "*", decoded_text=decode("ids"))


class Chunker:
    """Per-task model wrapper that splits texts into chunks, tokenizes chunks and decodes ids."""

    def __init__(self, model_proto: bytes, splits_at_markers: bool):
        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )
        self._splits_at_markers = splits_at_markers

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into chunks, each a run of markers plus the text up to the next marker."""
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        if not self._splits_at_markers:
            return pa.array([[text] for text in normalized], pa.list_(pa.binary()))
        # Normalized text contains no spaces, so a space is safe to use as the delimiter.
        delimited = (
            text.replace(
                _WORD_BOUNDARY_MARKER_BYTES, b" " + _WORD_BOUNDARY_MARKER_BYTES
            )
            for text in normalized
        )
        merged_runs = [
            text.replace(
                _WORD_BOUNDARY_MARKER_BYTES + b" ", _WORD_BOUNDARY_MARKER_BYTES
            )
            for text in delimited
        ]
        return pc.split_pattern(pa.array(merged_runs, pa.binary()), " ")

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids for each chunk."""
        ids = (
            self._segmenter.encode(chunks.to_pylist(), num_threads=1)
            if len(chunks)
            else []
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, lookup: pa.Table) -> pa.ListArray:
        """Return each text's ids, tokenizing only the distinct chunks missing from `lookup`."""
        chunks = self.cut(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        matches = pc.index_in(dict_encoded.dictionary, lookup["chunk"])
        row_indices = matches.fill_null(-1).to_numpy(
            zero_copy_only=False, writable=True
        )
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(lookup) + np.arange(len(misses))
        ids_by_chunk = pa.concat_arrays(
            [*lookup["ids"].chunks, self.segment(dict_encoded.dictionary.take(misses))]
        )
        ids = ids_by_chunk.take(row_indices[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, returning null for invalid lists."""

        def decode_row(row: pa.ListScalar) -> str | None:
            if not row.is_valid or row.values.null_count:
                return None
            ids = row.values.to_numpy()
            if not ids.size:
                return ""
            in_vocab = 0 <= ids.min() and ids.max() < len(self._processor)
            return self._processor.decode(ids.tolist()) if in_vocab else None

        return pa.array(map(decode_row, id_lists), pa.string())


def _load_model(model_proto: bytes) -> tuple[bytes, bool]:
    """Return the model and whether its pieces are guaranteed not to cross word boundaries."""
    processor = SentencePieceProcessor(model_proto=model_proto)
    pieces = [
        processor.id_to_piece(piece_id)
        for piece_id in range(processor.get_piece_size())
    ]
    crosses_boundary = any(
        _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER) for piece in pieces
    )
    return (
        model_proto,
        _WORD_BOUNDARY_MARKER in pieces
        and not crosses_boundary
        and " " not in processor.normalize("a b"),
    )


def _find_frequent_chunks(
    docs: DataFrame, broadcast_model: Broadcast, max_rows: int
) -> pa.Table:
    """Return `chunk` and `ids` for up to `max_rows` short chunks that occur in the most batches."""

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunker = None
        for texts in slice_batches((batch[0] for batch in batches), _BATCH_BYTES):
            chunker = chunker or Chunker(*broadcast_model.value)
            yield pa.record_batch({"chunk": chunker.cut(texts).flatten().unique()})

    @F.arrow_udf("array<int>")
    def tokenize_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Chunker(*broadcast_model.value).segment, batches)

    chunk_levels = (
        docs.select(utf8("text"))
        .mapInArrow(extract_distinct_chunks, "chunk binary")
        .filter(F.length("chunk") <= _MAX_TABLE_CHUNK_BYTES)
        .groupBy("chunk")
        .agg(F.floor(8 * F.log2(F.count("*"))).alias("level"))
        .filter("level > 0")
    )
    # Find the cutoff from a histogram of under 512 frequency levels; top-N would sort in one task.
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy(F.desc("level")))
    top_levels = (
        chunk_levels.groupBy("level")
        .agg(cumulative_count.alias("n"))
        .filter(F.col("n") <= max_rows)
    )
    frequent_chunks = chunk_levels.join(F.broadcast(top_levels), "level", "semi")
    lookup = frequent_chunks.select(
        "chunk", tokenize_chunks("chunk").alias("ids")
    ).toArrow()
    schema = pa.schema({"chunk": pa.binary(), "ids": pa.list_(pa.int32())})
    return lookup.cast(schema).combine_chunks()
