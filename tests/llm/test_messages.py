"""Test that packed rows are delivered intact and in order, and that message counts grow sublinearly."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from routeloom.llm.messages import Channel

NUM_GROUPS = 23


def generate_receivers(sender: int) -> np.ndarray:
    return np.sort(
        np.random.default_rng(sender).integers(1, NUM_GROUPS, size=400 * (sender % 4))
    )


@pytest.mark.parametrize(
    ("direct_groups", "most_messages"),
    [(NUM_GROUPS, NUM_GROUPS), (1, 5)],
    ids=["direct", "relayed"],
)
def test_received_rows_are_ordered_by_sender_then_send_order(
    spark, direct_groups, most_messages
):
    channel = Channel.among(NUM_GROUPS, "<i8", direct_groups)
    sent = [
        channel.packed(
            sender,
            generate_receivers(sender),
            np.arange(len(generate_receivers(sender))),
        )
        for sender in range(NUM_GROUPS)
    ]
    received = channel.relayed(
        spark.createDataFrame(pa.concat_tables(sent[::-1]).combine_chunks())
    ).toArrow()
    assert max(map(len, sent)) <= most_messages
    for receiver in range(NUM_GROUPS):
        messages = received.filter(pc.field("receiver") == receiver)
        expected = [
            (row, sender)
            for sender in range(NUM_GROUPS)
            for row in np.flatnonzero(generate_receivers(sender) == receiver)
        ]
        assert list(zip(*channel.opened(messages))) == expected
        assert len(messages) <= most_messages


def test_message_count_is_bounded_with_millions_of_groups():
    num_groups, rows = 25_000_000, np.arange(300_000)
    receivers = np.sort(np.random.default_rng(0).integers(num_groups, size=len(rows)))
    assert (
        len(
            Channel.among(num_groups, "<i8", direct_groups=1).packed(
                num_groups - 1, receivers, rows
            )
        )
        == 5000
    )
