"""Shuffle the columns of integer matrices between groups of rows as compressed messages.

With one message per sender-receiver pair, the message count would grow quadratically with the data while
each message got smaller, so each sender's fan-out is capped. When there are more receivers than the cap, a
message covers a hash bucket of them, and a relay merges several senders' messages and splits them into finer buckets.
"""

import math
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.llm.arrays import compress_matrix, decompressed, find_run_offsets

PARCELS = "sender long, receiver long, content binary"

_FAN_OUT = 512


class ShuffleRoute(NamedTuple):
    """A route of ``n_hops`` shuffles, with messages split about ``fan_out`` ways before each."""

    n_senders: int
    n_hops: int
    fan_out: int


def plan_route(n_senders: int, n_receivers: int) -> ShuffleRoute:
    """Return the route with the fewest hops within the fan-out limit."""
    n_hops = next(n for n in count(1) if _FAN_OUT**n >= n_receivers)
    return ShuffleRoute(
        max(n_senders, 1), n_hops, math.ceil(n_receivers ** (1 / n_hops))
    )


def pack_messages(
    sender: int,
    receivers: np.ndarray,
    matrix: np.ndarray,
    route: ShuffleRoute,
    hop: int = 1,
) -> pa.Table:
    """Build messages that route each ``matrix`` column one hop towards its receiver. All values must be non-negative."""
    buckets = receivers
    if hop < route.n_hops:
        buckets = (
            receivers.astype(np.uint64) * 0x9E3779B97F4A7C15 >> 32
        ) * route.fan_out**hop >> 32
        matrix = np.vstack([receivers, matrix])
    if (buckets[1:] < buckets[:-1]).any():
        order = buckets.argsort(kind="stable")
        buckets, matrix = buckets[order], matrix.take(order, axis=1)
    offsets = find_run_offsets(buckets)
    payloads = pa.array(
        [compress_matrix(matrix[:, start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )
    senders = np.full(len(payloads), sender, np.int64)
    return pa.table(
        {
            "sender": senders,
            "receiver": buckets[offsets[:-1]].astype(np.int64),
            "content": payloads,
        }
    )


def deliver_messages(messages: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Relay the output of ``pack_messages`` until each message holds only the columns for its ``receiver``."""
    for hop in range(1, route.n_hops):
        messages = _relay_messages(messages, route, hop)
    return messages


def _relay_messages(messages: DataFrame, route: ShuffleRoute, hop: int) -> DataFrame:
    """Merge and repack messages for ``hop + 1``. Each relay handles about as many columns as one sender."""

    def repack(group: pa.Table) -> pa.Table:
        matrix = np.hstack(list(map(decompressed, group["content"].to_pylist())))
        return pack_messages(
            group["sender"][0].as_py(), matrix[0], matrix[1:], route, hop + 1
        )

    sender = F.xxhash64("sender") if hop == 1 else F.col("sender")
    relay_id = F.pmod(sender, F.lit(math.ceil(route.n_senders / route.fan_out**hop)))
    return (
        messages.withColumn("sender", relay_id)
        .groupBy("sender", "receiver")
        .applyInArrow(repack, PARCELS)
    )
