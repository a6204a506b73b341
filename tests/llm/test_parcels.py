import numpy as np
import pyarrow as pa
import pytest

from closecall.llm import parcels
from closecall.llm.arrays import decompressed


@pytest.mark.parametrize("n", [6, 60, 150])
def test_all_to_all_delivery_uses_linear_number_of_batches(spark, monkeypatch, n):
    monkeypatch.setattr(parcels, "_FAN_OUT", 8)
    groups = (np.arange(n) // 3 << 33) + np.arange(n) % 3
    route = parcels.plan_route(n, n)
    sent = [
        parcels.pack_messages(
            sender, groups, np.vstack([np.full(n, sender), groups]), route
        )
        for sender in groups
    ]
    received = parcels.deliver_messages(
        spark.createDataFrame(pa.concat_tables(sent)), route
    ).collect()
    assert max(map(len, sent)) <= 8 and len(received) <= 8 * n
    messages = [
        (row.receiver, *message)
        for row in received
        for message in decompressed(bytes(row.content)).T
    ]
    assert sorted(messages) == [
        (receiver, sender, receiver) for receiver in groups for sender in groups
    ]
