"""Shuffle small NumPy rows between numbered groups, batched into compressed messages.

In a direct all-to-all exchange between n groups, messages shrink as n grows, until each holds one row and is
mostly overhead. For large n, groups are therefore arranged in buckets of about sqrt(n). Each group sends one message
per bucket, and a relay shuffle regroups the rows for each pair of buckets into one message per receiver. Every task
then handles about sqrt(n) messages, and as many rows as a single group sends.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routeloom.llm.arrays import runs

MESSAGE_SCHEMA = "sender int, receiver int, payload binary"


@dataclass(frozen=True)
class Channel:
    """Shuffle channel for rows of one NumPy dtype. ``district`` is the number of groups per bucket; 1 skips the relay."""

    row_type: np.dtype | str
    district: int

    @staticmethod
    def among(
        num_groups: int, row_type: np.dtype | str, direct_groups: int
    ) -> "Channel":
        """Create a channel for ``num_groups`` groups, using direct exchange if there are at most ``direct_groups``."""
        return Channel(
            row_type,
            1 if num_groups <= direct_groups else math.isqrt(num_groups - 1) + 1,
        )

    def packed(self, sender: int, receivers: np.ndarray, rows: np.ndarray) -> pa.Table:
        """Pack one sender's rows into messages. The rows must be sorted by receiver."""
        offsets = receivers % self.district
        return self._messages(sender, receivers - offsets, offsets, rows)

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Regroup packed messages so that each is addressed to a single ``receiver``."""
        if self.district == 1:
            return messages
        bucketed = messages.withColumn(
            "origin", col("sender") - col("sender") % self.district
        )
        return bucketed.groupBy("origin", "receiver").applyInArrow(
            lambda table: self._relay(table), MESSAGE_SCHEMA
        )

    def opened(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack one receiver's relayed messages into (rows, senders), sorted by sender and then by send order."""
        rows, senders, offsets = self._contents(messages)
        return rows, senders + offsets

    @property
    def _placed_row(self) -> np.dtype:
        """The dtype of a row plus an offset within a bucket: the receiver's before the relay, the sender's after it."""
        return np.dtype(
            [("row", self.row_type), ("place", np.min_scalar_type(self.district - 1))]
        )

    def _relay(self, messages: pa.Table) -> pa.Table:
        origin = messages["origin"][0].as_py()
        destination = messages["receiver"][0].as_py()
        rows, senders, offsets = self._contents(messages)
        order = np.argsort(offsets, kind="stable")
        return self._messages(
            origin, destination + offsets[order], senders[order] - origin, rows[order]
        )

    def _messages(
        self, sender: int, receivers: np.ndarray, offsets: np.ndarray, rows: np.ndarray
    ) -> pa.Table:
        if self.district > 1:
            rows, raw_rows = np.empty(len(rows), self._placed_row), rows
            rows["row"], rows["place"] = raw_rows, offsets
        starts, counts = runs(receivers)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(rows[start : start + count].tobytes())
            for start, count in zip(starts, counts)
        ]
        addresses = np.full(len(starts), sender, np.int32), receivers[starts].astype(
            np.int32
        )
        return pa.table(
            [*addresses, pa.array(payloads, pa.binary())],
            ["sender", "receiver", "payload"],
        )

    def _contents(
        self, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
        messages, decompress = (
            messages.sort_by("sender"),
            zstandard.ZstdDecompressor().decompress,
        )
        payloads = [decompress(payload) for payload in messages["payload"].to_pylist()]
        row_type = self._placed_row if self.district > 1 else np.dtype(self.row_type)
        counts = np.fromiter(map(len, payloads), np.int64) // row_type.itemsize
        rows = np.frombuffer(b"".join(payloads), row_type)
        senders = np.repeat(messages["sender"].to_numpy(), counts)
        return (
            (rows["row"], senders, rows["place"].astype(np.int32))
            if self.district > 1
            else (rows, senders, 0)
        )
