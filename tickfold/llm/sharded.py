"""Sharded sums and lookups keyed by 64-bit hash, shuffling packed arrays instead of rows.

Input is processed in *blocks* of bounded size, and tables are partitioned into *shards*, which are
equal hash ranges. A block sends each shard one row, a *cell*, with its sorted, distinct keys in
that range. Each key is therefore shuffled at most once per block regardless of its frequency, and
takes about six bytes.

With very many shards, cells would be tiny, so they are routed through intermediate *relays*. Each
relay merges the cells of several blocks for a wide range, then acts as a block itself and
repartitions them into narrower ranges.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickfold.llm.arrays import unique_with_inverse, lengths_to_offsets
from tickfold.llm.steps import stage_bucketed, write_bucketed

_CELL_ID_FIELDS = {"block": pa.int64(), "shard": pa.int32()}
CELL_SCHEMA = pa.schema(
    _CELL_ID_FIELDS | {"keys": pa.binary(), "values": pa.list_(pa.binary())}
)
_RESPONSE_SCHEMA = pa.schema(_CELL_ID_FIELDS | {"values": pa.binary()})
_RESPONSE_WITH_TALLY_SCHEMA = pa.schema(
    [*_RESPONSE_SCHEMA, ("tally", pa.list_(pa.int64()))]
)

Columns = dict[str, object]
Responses = Mapping[str, np.ndarray]
FAN_OUT = 1024
"""Approximate maximum number of rows emitted by a block or relay."""


@dataclass(frozen=True)
class Route:
    """A shuffle plan: the number of key ``ranges`` at each hop and the target count of ``tasks``."""

    ranges: tuple[int, ...]
    tasks: int

    @classmethod
    def to(cls, num_shards: int, num_tasks: int) -> "Route":
        """Build the route with the fewest hops to a table of ``num_shards`` shards."""
        hops = max(1, math.ceil(math.log(num_shards, FAN_OUT)))
        return cls(
            tuple(round(num_shards ** (hop / hops)) for hop in range(1, hops + 1)),
            num_tasks,
        )

    def onward(self) -> "Route":
        """Return the remaining route after the first hop."""
        return replace(self, ranges=self.ranges[1:])

    def lanes(self) -> int:
        """Return the number of tasks per key range on the first hop."""
        return max(1, round(self.tasks / self.ranges[0]))

    def with_receiver(self, sent: DataFrame) -> DataFrame:
        """Add ``receiver``, the salted shard key that assigns each cell to a first-hop task."""
        salt = pmod(xxhash64("block"), lit(self.lanes()))
        return sent.withColumn("receiver", salt * self.ranges[0] + col("shard"))


@dataclass(frozen=True)
class SumTable:
    """An output table at ``path``, with one row per ``shard`` built by ``finish(keys, sums)``."""

    path: str
    finish: Callable[[np.ndarray, np.ndarray], Columns]
    schema: pa.Schema


def pack_array(values: np.ndarray) -> bytes:
    """Split a numeric array into byte planes and compress it with Zstandard."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes), level=1)


def unpack_array(data: pa.Scalar, dtype: type) -> np.ndarray:
    """Decode the output of ``pack_array`` into a flat array."""
    return _from_byte_planes(zstandard.decompress(data.as_buffer()), np.dtype(dtype))


def _from_byte_planes(data: bytes, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
    return np.column_stack(planes).ravel().view(dtype)


def pack_values(values: np.ndarray) -> bytes:
    """Compress counts in the smallest dtype that fits, and doubles unsplit, since many repeat."""
    if values.dtype == np.float64:
        return b"d" + zstandard.compress(np.ascontiguousarray(values), level=1)
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    return downcast.dtype.char.encode() + pack_array(downcast)


def unpacked_values(data: pa.Scalar) -> np.ndarray:
    """Decode the counts or doubles encoded by ``pack_values``."""
    buffer = data.as_buffer()
    dtype = np.dtype(chr(buffer[0]))
    raw = zstandard.decompress(buffer[1:])
    return (
        np.frombuffer(raw, dtype)
        if dtype == np.float64
        else _from_byte_planes(raw, dtype)
    )


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys."""
    return pack_array(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: pa.Scalar) -> np.ndarray:
    """Decode the keys encoded by ``pack_keys``."""
    return np.cumsum(unpack_array(data, np.uint64))


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each key to one of ``num_shards`` equal hash ranges."""
    return ((keys >> 32) * num_shards >> 32).view(np.int64)


def cells(block: int, route: Route, keys: np.ndarray, *values: np.ndarray) -> Columns:
    """Partition a block's sorted, distinct keys and optional values into ``CELL_SCHEMA`` rows."""
    shards = assign_shards(keys, route.ranges[0])
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return {
        "block": [block] * len(parts),
        "shard": shards[starts],
        "keys": [pack_keys(keys[part]) for part in parts],
        "values": [[pack_values(column[part]) for column in values] for part in parts],
    }


def _factorize_keys(group: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys in a group of cells, and each cell's indices into those keys."""
    parts = [unpacked_keys(cell) for cell in group["keys"]]
    keys, inverse = unique_with_inverse(np.concatenate(parts))
    return keys, np.split(inverse, lengths_to_offsets(list(map(len, parts)))[1:-1])


def _sum_values(group: pa.Table, places: list[np.ndarray]) -> list[np.ndarray]:
    key_indices = np.concatenate(places, dtype=np.intp)
    parts = zip(*(map(unpacked_values, cell.values) for cell in group["values"]))
    return [
        np.bincount(key_indices, column).astype(
            int if column.dtype.kind == "u" else float
        )
        for column in map(np.concatenate, parts)
    ]


def _merge_cells(group: pa.Table) -> list[np.ndarray]:
    """Return a group's distinct keys, followed by the per-key sums of each value column."""
    keys, key_indices = _factorize_keys(group)
    return [keys, *_sum_values(group, key_indices)]


def _concat_in_key_order(responses: pa.Table) -> np.ndarray:
    return np.concatenate(
        [unpacked_values(cell) for cell in responses.sort_by("shard")["values"]]
    )


def _relay_cells(sent: DataFrame, route: Route) -> DataFrame:
    def merge_and_forward(group: pa.Table) -> pa.Table:
        relay_id = group["receiver"][0].as_py()
        return pa.table(
            cells(relay_id, route.onward(), *_merge_cells(group)), schema=CELL_SCHEMA
        )

    relays = route.with_receiver(sent).groupBy("receiver")
    return relays.applyInArrow(merge_and_forward, from_arrow_schema(CELL_SCHEMA))


def sum_by_key(
    sent: DataFrame, route: Route, finish: Callable[..., Columns], schema: pa.Schema
) -> DataFrame:
    """Sum cell values by key and return one row per ``shard``, built by ``finish(keys, *sums)``."""

    def aggregate_shard(group: pa.Table) -> pa.Table:
        row = {"shard": group["shard"][0].as_py(), **finish(*_merge_cells(group))}
        return pa.Table.from_pylist([row], schema)

    if len(route.ranges) > 1:
        return sum_by_key(_relay_cells(sent, route), route.onward(), finish, schema)
    return sent.groupBy("shard").applyInArrow(
        aggregate_shard, from_arrow_schema(schema)
    )


def sum_and_respond(
    scope: ExitStack,
    sent: DataFrame,
    route: Route,
    tally: Callable[[np.ndarray], np.ndarray],
    table: SumTable | None = None,
) -> DataFrame:
    """Return one response per cell with the global sum for each of its keys.

    ``tally`` reduces a shard's sums to a few integers. Summing the ``tally`` column over all
    responses gives their totals across shards. If ``table`` is given, the sums are also written to
    it from the same shuffle, and the responses remain readable until ``scope`` exits.
    """

    def build_responses(
        requests: pa.Table,
        places: list[np.ndarray],
        sums: np.ndarray,
        totals: np.ndarray,
    ) -> pa.Table:
        payloads = [pack_values(sums[indices]) for indices in places]
        tallies = [totals, *[np.zeros_like(totals)] * (len(payloads) - 1)]
        return pa.table(
            [requests["block"], requests["shard"], payloads, tallies],
            schema=_RESPONSE_WITH_TALLY_SCHEMA,
        )

    def respond_from_shard(requests: pa.Table) -> pa.Table:
        keys, key_indices = _factorize_keys(requests)
        (sums,) = _sum_values(requests, key_indices)
        responses = build_responses(requests, key_indices, sums, tally(sums))
        if table is None:
            return responses
        row = {"shard": requests["shard"][0].as_py(), **table.finish(keys, sums)}
        shard_table = pa.Table.from_pylist([row], table.schema)
        return pa.concat_tables([responses, shard_table], promote_options="default")

    def respond_from_relay(requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals = np.sum(responses["tally"].to_pylist(), axis=0)
        return build_responses(
            requests,
            _factorize_keys(requests)[1],
            _concat_in_key_order(responses),
            totals,
        )

    if len(route.ranges) == 1:
        schema = (
            pa.unify_schemas([_RESPONSE_WITH_TALLY_SCHEMA, table.schema])
            if table
            else _RESPONSE_WITH_TALLY_SCHEMA
        )
        results = sent.groupBy("shard").applyInArrow(
            respond_from_shard, from_arrow_schema(schema)
        )
        if table is None:
            return results
        results = stage_bucketed(results, "shard", scope)
        shards = results.filter(isnull("block")).select(table.schema.names)
        write_bucketed(shards, table.path, "shard")
        return results.filter(isnotnull("block")).select(
            _RESPONSE_WITH_TALLY_SCHEMA.names
        )
    next_hop_responses = sum_and_respond(
        scope, _relay_cells(sent, route), route.onward(), tally, table
    )
    sources = next_hop_responses.withColumnRenamed("block", "receiver")
    cogrouped = (
        route.with_receiver(sent)
        .groupBy("receiver")
        .cogroup(sources.groupBy("receiver"))
    )
    return cogrouped.applyInArrow(
        respond_from_relay, from_arrow_schema(_RESPONSE_WITH_TALLY_SCHEMA)
    )


def lookup_values(
    sent: DataFrame, route: Route, table: DataFrame, default: float
) -> DataFrame:
    """Look up each cell's keys in ``table``, using ``default`` for missing keys."""

    def build_responses(
        requests: pa.Table, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        keys = np.append(keys, ~np.uint64(0))
        values = np.append(values, default)
        payloads = []
        for lookup_keys in map(unpacked_keys, requests["keys"]):
            indices = np.searchsorted(keys, lookup_keys)
            results = np.where(keys[indices] == lookup_keys, values[indices], default)
            payloads.append(pack_values(results))
        return pa.table(
            [requests["block"], requests["shard"], payloads], schema=_RESPONSE_SCHEMA
        )

    def respond_from_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not (requests.num_rows and shard.num_rows):
            return build_responses(requests, np.empty(0, np.uint64), np.empty(0))
        return build_responses(
            requests,
            unpacked_keys(shard["keys"][0]),
            unpacked_values(shard["values"][0]),
        )

    def respond_from_relay(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return build_responses(
            requests, _factorize_keys(requests)[0], _concat_in_key_order(responses)
        )

    if len(route.ranges) == 1 and route.lanes() == 1:
        # Group directly by shard to avoid shuffling a bucketed table.
        cogrouped = sent.groupBy("shard").cogroup(table.groupBy("shard"))
        return cogrouped.applyInArrow(
            respond_from_shard, from_arrow_schema(_RESPONSE_SCHEMA)
        )
    if len(route.ranges) > 1:
        next_hop_responses = lookup_values(
            _relay_cells(sent, route), route.onward(), table, default
        )
        sources = next_hop_responses.withColumnRenamed("block", "receiver")
        respond = respond_from_relay
    else:
        replicated = table.withColumn(
            "lane", explode(sequence(lit(0), lit(route.lanes() - 1)))
        )
        receiver = col("lane").cast("long") * route.ranges[0] + col("shard")
        sources = replicated.select(receiver.alias("receiver"), "keys", "values")
        respond = respond_from_shard
    cogrouped = (
        route.with_receiver(sent)
        .groupBy("receiver")
        .cogroup(sources.groupBy("receiver"))
    )
    return cogrouped.applyInArrow(respond, from_arrow_schema(_RESPONSE_SCHEMA))


def map_blocks(
    blocks: DataFrame,
    responses_by_name: Mapping[str, DataFrame],
    func: Callable[[pa.Table, Responses], Columns],
    schema: pa.Schema = CELL_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each row of ``blocks`` and its response values, ordered by key."""

    def apply_without_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield pa.record_batch(
                    func(pa.table(batch.slice(row, 1)), {}), schema=schema
                )

    def apply_with_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        parts = defaultdict(lambda: [np.empty(0, np.uint8)])
        for name, cell in zip(responses["name"].to_pylist(), responses["values"]):
            parts[name].append(unpacked_values(cell))
        arrays = {name: np.concatenate(parts[name]) for name in names}
        parts.clear()
        return pa.table(func(block, arrays), schema=schema)

    if not (names := list(responses_by_name)):
        return blocks.mapInArrow(apply_without_responses, from_arrow_schema(schema))
    tagged = (
        df.withColumn("name", lit(name)) for name, df in responses_by_name.items()
    )
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, tagged).groupBy("block")
    )
    return cogrouped.applyInArrow(apply_with_responses, from_arrow_schema(schema))
