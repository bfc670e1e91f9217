"""Route batched key lookups from blocks to the shards that own the keys, and route the responses back.

A shard owns the keys whose hash prefix equals its id. With all-to-all routing, batches would shrink to single keys as
the corpus grows, so each sender is limited to `FAN_OUT` destinations. Beyond that, intermediate *relays* are added:
each merges several blocks' requests for a range of shards, forwards them as if it were a block itself, and returns
the responses. Each additional level supports a corpus `FAN_OUT` times as large, and no task holds more than about one
block of data.
"""

import math
from collections.abc import Callable, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzgauge.llm.blocks import LARGE_ROWS
from buzzgauge.session import materialize, written_meanwhile

# Affects only the execution plan, not the results.
FAN_OUT = 1024


class MessageCodec(Protocol):
    """Serialisation for one key/value type. Requests have `shard` and `block` columns; responses have `block`."""

    def ask(self, block: int, keys: Any, bits: int) -> pa.RecordBatch:
        """Build one request per shard that owns any of the distinct keys. Shard ids are `bits`-bit hash prefixes."""

    def merge(self, questions: pa.Table) -> tuple[Any, Sequence[np.ndarray]]:
        """Return the deduplicated keys of all requests, and each request's indices into them."""

    def reply(
        self, questions: pa.Table, values: Any, key_indices: Sequence[np.ndarray]
    ) -> pa.Table:
        """Build one response per request, containing the values at its key indices."""

    def read(self, responses: pa.Table) -> Any:
        """Decode the values from all responses to one block, in the order of its keys."""


def hash_to_shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the leading `bits` bits of each 64-bit hash as its shard id."""
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).view(np.int64)


def route_requests(
    codec: MessageCodec,
    build_requests: Callable[[int], DataFrame],
    resolve_requests: Callable[[DataFrame], DataFrame],
    min_shards: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Route requests across at least `min_shards` shards and return the responses.

    `build_requests` creates the requests for a given hash prefix length in bits. `resolve_requests` receives them once
    they are addressed to their final shards, and must return a materialized DataFrame.
    """
    total_bits = (min_shards - 1).bit_length()
    num_levels = max(1, math.ceil(total_bits / math.log2(fan_out)))

    def route_level(requests_df: DataFrame, level: int) -> DataFrame:
        if level == num_levels:
            return resolve_requests(requests_df)
        bits = total_bits * level // num_levels
        next_bits = total_bits * (level + 1) // num_levels

        def forward_requests(requests: pa.Table) -> pa.Table:
            return pa.table(
                codec.ask(
                    requests["relay"][0].as_py(), codec.merge(requests)[0], next_bits
                )
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return codec.reply(
                requests, codec.read(responses), codec.merge(requests)[1]
            )

        relay_id = F.xxhash64(
            "shard", F.pmod(F.xxhash64("block"), 2 ** (total_bits - bits))
        )
        with written_meanwhile(
            requests_df.withColumn("relay", relay_id), LARGE_ROWS
        ) as staged_df:
            responses_df = route_level(
                staged_df.groupBy("relay").applyInArrow(
                    forward_requests, requests_df.schema
                ),
                level + 1,
            )
            cogrouped = staged_df.groupBy("relay").cogroup(
                responses_df.groupBy("block")
            )
            return materialize(
                cogrouped.applyInArrow(relay_responses, responses_df.schema), LARGE_ROWS
            )

    return route_level(build_requests(total_bits // num_levels), 1)
