"""Find keys shared across a host's shards without collecting the host's data in one task.

Each shard sends its keys and their owners to range-partitioned buckets. Each bucket compares the owners and responds
to the shards. Keys are shuffled in sorted, compressed form, and a shard sends each key once regardless of frequency.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staymix.llm.batches import lengths_to_offsets

REQUEST_SCHEMA = "host STRING, shard BIGINT, topic STRING, spare_least BOOLEAN, bucket BIGINT, keys BINARY, owners BINARY"


def owner_bounds(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, with the minimum and maximum owner of each."""
    order = np.argsort(keys)
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    return (
        distinct_keys,
        np.minimum.reduceat(owners[order], starts),
        np.maximum.reduceat(owners[order], starts),
    )


def build_requests(
    shard: pa.Table,
    topic: str,
    keys: np.ndarray,
    owners: np.ndarray,
    bucket_width: int,
    spare_least: bool = False,
) -> list[dict]:
    """Build a shard's ``REQUEST_SCHEMA`` rows, one per non-empty key range of size ``bucket_width``.

    ``keys`` must be distinct and sorted in ascending order.
    """
    header = {name: shard[name][0].as_py() for name in ("host", "shard")} | {
        "topic": topic,
        "spare_least": spare_least,
    }
    buckets, starts = np.unique(keys // bucket_width, return_index=True)
    return [
        header
        | {
            "bucket": bucket,
            "keys": _delta_encode(keys[start:end]),
            "owners": _compress(owners[start:end]),
        }
        for bucket, (start, end) in zip(
            buckets.tolist(), pairwise([*starts, len(keys)])
        )
    ]


def find_shared_keys(letters: DataFrame) -> DataFrame:
    """Return each shard's requested keys that also have another owner, or a smaller owner if ``spare_least`` is set."""
    return letters.groupBy("host", "topic", "bucket").applyInArrow(
        _compare_key_owners, "host STRING, shard BIGINT, topic STRING, keys BINARY"
    )


def get_response_keys(responses: pa.Table, topic: str) -> np.ndarray:
    """Decode the keys in a shard's responses for ``topic``."""
    payloads = responses["keys"].filter(pc.equal(responses["topic"], topic)).to_pylist()
    return np.concatenate([np.empty(0, np.int64), *map(_unpack, payloads)])


def _compare_key_owners(letters: pa.Table) -> pa.Table:
    request_keys = [_unpack(payload) for payload in letters["keys"].to_pylist()]
    keys = np.concatenate(request_keys)
    owners = np.concatenate(
        [
            _decompress(payload).view(np.int64)
            for payload in letters["owners"].to_pylist()
        ]
    )
    distinct_keys, min_owners, max_owners = owner_bounds(keys, owners)
    key_indices = np.searchsorted(distinct_keys, keys)
    is_shared = min_owners[key_indices] < (
        owners if letters["spare_least"][0].as_py() else max_owners[key_indices]
    )
    shared_keys = [
        keys[start:end][is_shared[start:end]]
        for start, end in pairwise(lengths_to_offsets(list(map(len, request_keys))))
    ]
    responses = letters.select(["host", "shard", "topic"]).append_column(
        "keys", pa.array(map(_delta_encode, shared_keys), pa.binary())
    )
    return responses.filter([len(shard_keys) > 0 for shard_keys in shared_keys])


def _delta_encode(keys: np.ndarray) -> bytes:
    """Delta-encode and compress the keys, grouping bytes by significance so that runs of zeros compress well."""
    return _compress(np.diff(keys, prepend=0).view(np.uint8).reshape(-1, 8).T)


def _unpack(pack: bytes) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(_decompress(pack).reshape(8, -1).T.tobytes(), np.int64)
    )


def _compress(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def _decompress(pack: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(pack[8:], int.from_bytes(pack[:8]), "zstd", asbytes=True),
        np.uint8,
    )
