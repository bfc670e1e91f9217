"""SentencePiece encoding and decoding.

Each distinct word in the corpus is segmented once. Every block of documents requests token ids from the shards that
own its words, then assembles each document's token sequence from the responses.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from buzzgauge.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    pack,
    concat_ranges,
    segment_sums,
    slice_by_size,
    unpack,
)
from buzzgauge.llm.blocks import LARGE_ROWS, encode_blocks, iter_blocks, word_codes
from buzzgauge.llm.columns import doc_id, text_hash
from buzzgauge.llm.lattice import with_best_paths
from buzzgauge.llm.piece_model import PieceModel
from buzzgauge.llm.routing import FAN_OUT, route_requests, hash_to_shard
from buzzgauge.llm.words import hash_strings
from buzzgauge.session import get_shuffle_partitions, materialize, written_meanwhile

# A task needs about four times a block's text size in memory. Affects only the execution plan, not the results.
BLOCK_BYTES = 48 * 1024 * 1024

_WORDS_AT_ONCE = 100_000
# Outside Latin-1, so it cannot collide with a decoded byte.
_SEPARATOR = "‖"

_REQUEST_SCHEMA = (
    "shard bigint, block bigint, codes binary, lengths binary, letters binary"
)
_RESPONSE_SCHEMA = "block bigint, codes binary, sizes binary, pieces binary"


def encode(
    docs: DataFrame,
    model: PieceModel,
    carry: Sequence[Column] = (),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Tokenize each document without truncation, returning `doc_id`, the small `carry` columns and the token `ids`.

    Null or empty text yields no ids. Out-of-vocabulary characters fall back to bytes, or to a single unknown id if the
    model has no byte pieces. The ids match the SentencePiece library for words of any length, except for ties between
    unigram paths and consecutive unknown ids, which the library merges.
    """
    blocks = encode_blocks(
        docs.select(doc_id(), *carry, "text"), model.split, block_bytes
    )
    [(num_requested_words,)] = blocks.agg(F.sum(F.size("vocabulary"))).collect()
    num_shards = (num_requested_words or 0) // _WORDS_AT_ONCE + 1
    resolve_requests = partial(
        _resolve_requests,
        model,
        max(num_shards, get_shuffle_partitions(docs.sparkSession)),
    )
    responses = route_requests(
        _WordCodec(),
        partial(_build_requests, blocks),
        resolve_requests,
        num_shards,
        fan_out,
    )
    block_responses = (
        responses.repartition("block")
        .groupBy("block")
        .agg(F.collect_list(F.struct("*")).alias("answers"))
    )
    joined_df = blocks.drop("vocabulary").join(block_responses, "block", "left")
    schema = (
        StructType()
        .add("row", blocks.schema["rows"].dataType.elementType)
        .add("ids", ArrayType(IntegerType()))
    )
    return joined_df.mapInArrow(_expand_to_token_ids, schema).select("row.*", "ids")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for null input.

    Control ids are dropped, and invalid UTF-8 bytes become U+FFFD. Decoding inverts encoding apart from the model's
    normalisation. As in the SentencePiece library, a "▁" in the text is treated as a space.
    """
    # Latin-1 maps each byte to one character, so pieces holding partial UTF-8 sequences can be concatenated as strings.
    surfaces = [surface.decode("latin-1") for surface in model.surfaces()]
    surface_lookup = F.split(F.lit(_SEPARATOR.join(surfaces)), _SEPARATOR)
    joined = F.array_join(
        F.transform(ids, lambda token_id: F.get(surface_lookup, token_id)),
        "",
        surfaces[model.unknown_id],
    )
    text = F.make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string"))
    return F.regexp_replace(text, "^ ", "") if model.adds_space else text


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids` and a `round_trip` flag that is true if decoding reproduces the text."""
    encoded = encode(docs, model, carry=[text_hash()])
    n_tokens = F.size("ids").cast("bigint")
    round_trip = text_hash(decode("ids", model)) == F.col("key")
    return encoded.select(
        "doc_id", n_tokens.alias("n_tokens"), "ids", round_trip.alias("round_trip")
    )


class _WordCodec:
    """`MessageCodec` for words and their token ids. `codes` holds delta-encoded indices into the block's vocabulary."""

    def ask(self, block: int, keys: pa.Array, bits: int) -> pa.RecordBatch:
        shards = hash_to_shard(hash_strings(keys), bits)
        target_shards, counts = np.unique(shards, return_counts=True)
        requests = []
        for shard, codes in zip(
            target_shards,
            np.split(np.argsort(shards, kind="stable"), np.cumsum(counts)),
            strict=False,
        ):
            words = keys.take(codes)
            lengths = pc.binary_length(words).to_numpy()
            word_bytes = np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
            packed = {
                "codes": pack(np.diff(codes, prepend=0)),
                "lengths": pack(lengths),
                "letters": pack(word_bytes),
            }
            requests.append({"shard": int(shard), "block": block, **packed})
        return pa.RecordBatch.from_pylist(requests)

    def merge(self, questions: pa.Table) -> tuple[pa.Array, Sequence[np.ndarray]]:
        requested_words = [
            to_string_array(
                unpack(request["letters"], np.uint8),
                lengths_to_offsets(unpack(request["lengths"])),
            )
            for request in questions.to_pylist()
        ]
        encoded_chunks = pa.chunked_array(requested_words).dictionary_encode().chunks
        return encoded_chunks[-1].dictionary, [
            chunk.indices.to_numpy() for chunk in encoded_chunks
        ]

    def reply(
        self,
        questions: pa.Table,
        values: pa.ListArray,
        key_indices: Sequence[np.ndarray],
    ) -> pa.Table:
        results = [values.take(indices) for indices in key_indices]
        sizes = [pack(id_lists.value_lengths().to_numpy()) for id_lists in results]
        pieces = [pack(id_lists.flatten().to_numpy()) for id_lists in results]
        return pa.table(
            {
                "block": questions["block"],
                "codes": questions["codes"],
                "sizes": sizes,
                "pieces": pieces,
            }
        )

    def read(self, responses: pa.Table) -> pa.ListArray:
        pieces, sizes, deltas = (
            [unpack(packed.as_py(), np.int32) for packed in responses[name]]
            for name in ["pieces", "sizes", "codes"]
        )
        sort_indices = np.argsort(np.concatenate(list(map(np.cumsum, deltas))))
        return to_list_array(np.concatenate(pieces), np.concatenate(sizes)).take(
            sort_indices
        )


def _build_requests(blocks: DataFrame, bits: int) -> DataFrame:
    def generate_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield _WordCodec().ask(
                block["block"].as_py(), block["vocabulary"].values, bits
            )

    return (
        blocks.select("block", "vocabulary")
        .filter(F.size("vocabulary") > 0)
        .mapInArrow(generate_requests, _REQUEST_SCHEMA)
    )


def _resolve_requests(model: PieceModel, tasks: int, questions: DataFrame) -> DataFrame:
    codec = _WordCodec()
    by_shard = questions.groupBy("shard")

    def deduplicate_words(requests: pa.Table) -> pa.Table:
        words, _ = codec.merge(requests)
        return pa.table(
            {"shard": pa.repeat(requests["shard"][0], len(words)), "word": words}
        )

    def build_responses(requests: pa.Table, segmented: pa.Table) -> pa.Table:
        words, key_indices = codec.merge(requests)
        paths = (
            segmented["path"]
            .take(pc.index_in(words, segmented["word"]))
            .combine_chunks()
        )
        return codec.reply(requests, model.spell(words, paths), key_indices)

    vocabulary = by_shard.applyInArrow(deduplicate_words, "shard bigint, word string")
    with written_meanwhile(with_best_paths(vocabulary, model, tasks)) as paths_df:
        return materialize(
            by_shard.cogroup(paths_df.groupBy("shard")).applyInArrow(
                build_responses, _RESPONSE_SCHEMA
            ),
            LARGE_ROWS,
        )


def _build_token_lookup(responses: pa.ListScalar) -> pa.ListArray:
    """Return the token ids for each word in a block's vocabulary. `responses` is null if the block has no words."""
    if not responses.is_valid:
        return pa.array([], pa.list_(pa.int32()))
    return _WordCodec().read(
        pa.table(responses.values.flatten(), responses.values.type.names)
    )


def _expand_to_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        rows = block["rows"].values
        lengths = block["lengths"].values.to_numpy()
        token_lookup = _build_token_lookup(block["answers"])
        sizes = token_lookup.value_lengths().to_numpy()
        pieces = token_lookup.flatten().to_numpy()
        codes = word_codes(block)
        text_offsets = lengths_to_offsets(lengths)
        piece_offsets = lengths_to_offsets(sizes)
        for span in slice_by_size(lengths + 1, _WORDS_AT_ONCE):
            batch_codes = codes[text_offsets[span.start] : text_offsets[span.stop]]
            ids = pieces[concat_ranges(piece_offsets[batch_codes], sizes[batch_codes])]
            yield pa.record_batch(
                {
                    "row": rows[span],
                    "ids": to_list_array(
                        ids, segment_sums(sizes[batch_codes], lengths[span])
                    ),
                }
            )
