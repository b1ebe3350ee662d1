"""Batched, corpus-wide lookups of shingles, phrases or words, at a few bytes per lookup.

Each block deduplicates its keys and sends each hash bucket one request row with an array of keys.
The bucket responds in the same order, so neither ids nor positions are shuffled, and a key that
appears in every document costs only one entry per block.

For very large corpora, the fan-out per block and fan-in per bucket would be too high. Requests then
go through relays, each of which serves a subset of the blocks and a range of the buckets, and
aggregates duplicate keys again. This keeps groups at a few megabytes, up to hundreds of terabytes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import (
    flat,
    list_offsets,
    to_list_array,
    run_offsets,
    run_start_mask,
)
from formsift.llm.blocks import Block, Blocks
from formsift.llm.runtime import Columns, Store, map_cogroups, map_groups, union_by_name
from formsift.llm.texts import Texts

MAX_FAN_OUT = 4096
_MIN_BUCKETS = 8


class LookupRequests(NamedTuple):
    """Distinct keys sorted by bucket, each with an integer weight."""

    buckets: np.ndarray
    keys: pa.Array | np.ndarray
    weights: np.ndarray


class RoutedRequests(NamedTuple):
    """Request rows addressed to buckets, plus the return routes if relays are used."""

    questions: DataFrame
    ways_back: DataFrame | None

    def to_blocks(self, answers: DataFrame) -> DataFrame:
        """Route responses back to the requesting blocks.

        For each request row, `answers` holds its block, its bucket, and any number of arrays with
        one entry per key. An entry must not depend on which block requested it.
        """
        if self.ways_back is None:
            return answers
        return map_cogroups(
            self.ways_back, answers, "block", _relay_responses, answers.schema.toDDL()
        )


@dataclass(frozen=True)
class Router:
    """Hash-partitions a corpus's keys into buckets. `combine` merges weights of duplicate keys."""

    n_buckets: int
    buckets_per_relay: int
    key_type: str
    combine: np.ufunc

    @classmethod
    def of(
        cls, blocks: Blocks, bucket_bytes: int, key_type: str, combine: np.ufunc
    ) -> "Router":
        """Create a router where each bucket receives the keys of about `bucket_bytes` of text."""
        n_buckets = max(_MIN_BUCKETS, -(-blocks.n_bytes // bucket_bytes))
        return cls(n_buckets, -(-n_buckets // MAX_FAN_OUT), key_type, combine)

    @property
    def schema(self) -> str:
        """The request row schema. In rows sent to a relay, `onward` has each key's final bucket."""
        array_fields = (
            f"keys array<{self.key_type}>, weights array<long>, onward array<int>"
        )
        return f"block long, bucket int, {array_fields}"

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket using its upper 32 bits."""
        return ((hashes.view(np.uint64) >> 32) * np.uint64(self.n_buckets) >> 32).view(
            np.int64
        )

    def rows(self, sender_id: int, requests: LookupRequests) -> dict:
        """Build the columns of `schema` for the requests of one block or other sender."""
        return _rows(sender_id, requests, self.buckets_per_relay)

    def ask(
        self, blocks: Blocks, build_requests: Callable[[Block], LookupRequests]
    ) -> DataFrame:
        """Build the request rows for all blocks."""

        def build_request_rows(block: Block) -> Columns:
            return union_by_name(self.rows(block.number, build_requests(block)))

        return blocks.map(build_request_rows, self.schema)

    def routed(self, asked: DataFrame, store: Store) -> RoutedRequests:
        """Route request rows to their buckets, through relays if needed."""
        if self.buckets_per_relay == 1:
            return RoutedRequests(asked, None)
        block_shard = F.pmod(F.xxhash64("block"), self.buckets_per_relay)
        with_relay_df = asked.withColumn(
            "relay", F.shiftleft(block_shard, 32) + F.col("bucket")
        )
        schema = f"{self.schema}, senders array<long>, places array<array<int>>"
        relayed_df = store(map_groups(with_relay_df, "relay", self._pass_on, schema))
        return RoutedRequests(
            relayed_df.filter("bucket IS NOT NULL").select(*asked.columns),
            relayed_df.filter("bucket IS NULL").select("block", "senders", "places"),
        )

    def _pass_on(self, asked: pa.RecordBatch) -> Columns:
        """Merge a relay's requests and add a row mapping each sender's keys to the merged ones."""
        relay_id = asked["relay"][0].as_py()
        keys = asked["keys"].flatten()
        buckets = asked["onward"]
        composite_keys = (
            flat(buckets).astype(np.int64) << 32 | keys.dictionary_encode().indices
        )
        order = np.argsort(composite_keys)
        is_first = run_start_mask(composite_keys[order])
        inverse = np.empty(len(order), np.int32)
        inverse[order] = np.cumsum(is_first) - 1
        weights = self.combine.reduceat(
            flat(asked["weights"])[order], np.flatnonzero(is_first)
        )
        merged = LookupRequests(
            flat(buckets)[order[is_first]], keys.take(order[is_first]), weights
        )
        return_route = {
            "block": [relay_id],
            "senders": to_list_array(asked["block"], [0, len(asked)]),
            "places": to_list_array(
                to_list_array(inverse, list_offsets(buckets)), [0, len(asked)]
            ),
        }
        return union_by_name(_rows(relay_id, merged, 1), return_route)


@dataclass(frozen=True)
class Tally:
    """Approximate corpus-wide occurrence counts of hashed keys.

    Keys within a bucket are identified by 32 bits, so collisions inflate about one count in a few
    thousand. The overcount is the same for every lookup of a key, and no key is undercounted.
    """

    router: Router

    @classmethod
    def of(cls, blocks: Blocks, bucket_bytes: int) -> "Tally":
        """Create a tally sized for the corpus."""
        return cls(Router.of(blocks, bucket_bytes, "int", np.add))

    def ask(
        self, blocks: Blocks, extract_keys: Callable[[Texts], np.ndarray], store: Store
    ) -> DataFrame:
        """Count keys across all blocks and return stored responses for `Blocks.map_answered`."""

        def build_requests(block: Block) -> LookupRequests:
            keys = np.sort(self._shortened(extract_keys(block.texts)))
            runs = run_offsets(keys)
            return LookupRequests(
                keys[runs[:-1]] >> 32, keys[runs[:-1]].astype(np.int32), np.diff(runs)
            )

        routed = self.router.routed(self.router.ask(blocks, build_requests), store)
        schema = "block long, bucket int, counts array<int>"
        return store(
            routed.to_blocks(
                map_groups(routed.questions, "bucket", _sum_weights_by_key, schema)
            )
        )

    def counts(self, keys: np.ndarray, answers: pa.RecordBatch) -> np.ndarray:
        """Return the corpus-wide count of each key that a block requested."""
        _, inverse = np.unique(self._shortened(keys), return_inverse=True)
        return flat(answers["counts"])[inverse]

    def _shortened(self, keys: np.ndarray) -> np.ndarray:
        return self.router.buckets(keys) << 32 | keys.view(np.int64) & 0xFFFFFFFF


def _rows(sender_id: int, requests: LookupRequests, buckets_per_row: int) -> dict:
    destinations = requests.buckets // buckets_per_row
    offsets = run_offsets(destinations)
    return {
        "block": np.full(len(offsets) - 1, sender_id),
        "bucket": destinations[offsets[:-1]],
        "keys": to_list_array(requests.keys, offsets),
        "weights": to_list_array(requests.weights, offsets),
        "onward": to_list_array(requests.buckets, offsets * (buckets_per_row > 1)),
    }


def _relay_responses(way_back: pa.RecordBatch, answers: pa.RecordBatch) -> Columns:
    indices = way_back["places"].flatten()
    arrays = answers.sort_by("bucket").drop_columns(["block", "bucket"]).columns
    return (
        way_back["senders"].flatten(),
        np.full(len(indices), way_back["block"][0].as_py() & 0xFFFFFFFF),
        *[
            to_list_array(array.flatten().take(flat(indices)), list_offsets(indices))
            for array in arrays
        ],
    )


def _sum_weights_by_key(asked: pa.RecordBatch) -> Columns:
    _, inverse = np.unique(flat(asked["keys"]), return_inverse=True)
    totals = (
        np.bincount(inverse, flat(asked["weights"]))
        .clip(max=2**31 - 1)
        .astype(np.int32)
    )
    return (
        asked["block"],
        asked["bucket"],
        to_list_array(totals[inverse], list_offsets(asked["keys"])),
    )
