"""A cuckoo filter over SHA-256 digests (Fan et al., 2014), and a digest set that keeps a filter in sync."""

from __future__ import annotations

from array import array
from collections.abc import Iterable

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200
_EMPTY = 0


class CuckooFilter:
    """A filter with 16-bit fingerprints, no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, slots: bytes) -> None:
        self._slots = array("H", slots)
        self._mask = self.buckets - 1

    @classmethod
    def empty(cls, n_buckets: int = 16) -> CuckooFilter:
        """Create an empty filter. ``n_buckets`` must be a power of two."""
        return cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))

    @property
    def buckets(self) -> int:
        return len(self._slots) // _SLOTS_PER_BUCKET

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket_indices = self._locate(digest)
        return any(
            fingerprint in self._bucket(bucket_index) for bucket_index in bucket_indices
        )

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, in which case the filter has lost an entry and must be rebuilt."""
        fingerprint, bucket_indices = self._locate(digest)
        if any(
            self._replace(bucket_index, _EMPTY, fingerprint)
            for bucket_index in bucket_indices
        ):
            return True
        bucket_index = bucket_indices[0]
        for kick in range(_MAX_KICKS):
            slot = (
                bucket_index * _SLOTS_PER_BUCKET
                + (fingerprint + kick) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket_index = self._other_home(bucket_index, fingerprint)
            if self._replace(bucket_index, _EMPTY, fingerprint):
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously inserted digest. Removing any other could delete an entry with the same fingerprint."""
        fingerprint, bucket_indices = self._locate(digest)
        if not any(
            self._replace(bucket_index, fingerprint, _EMPTY)
            for bucket_index in bucket_indices
        ):
            raise KeyError(digest)

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        fingerprint = int.from_bytes(digest[:2], "big") or 1
        bucket_index = int.from_bytes(digest[2:10], "big") & self._mask
        return fingerprint, (bucket_index, self._other_home(bucket_index, fingerprint))

    def _other_home(self, bucket_index: int, fingerprint: int) -> int:
        return (bucket_index ^ fingerprint * 0x5BD1E995) & self._mask

    def _bucket(self, bucket_index: int) -> array:
        return self._slots[
            bucket_index * _SLOTS_PER_BUCKET : (bucket_index + 1) * _SLOTS_PER_BUCKET
        ]

    def _replace(self, bucket_index: int, old: int, new: int) -> bool:
        bucket = self._bucket(bucket_index)
        if old in bucket:
            self._slots[bucket_index * _SLOTS_PER_BUCKET + bucket.index(old)] = new
        return old in bucket


class DigestSet:
    """A cuckoo filter plus its full digests, which allow safe deletion and rebuilding a larger filter on overflow."""

    def __init__(self, keys: Iterable[bytes] = (), slots: bytes | None = None) -> None:
        """Create an empty set, or restore one from stored ``keys`` and their filter's ``slots``."""
        self.keys = set(keys)
        self.filter = CuckooFilter(slots) if slots else CuckooFilter.empty()

    def add(self, digest: bytes) -> None:
        """Add a digest if it is not already present."""
        if digest in self.keys:
            return
        self.keys.add(digest)
        inserted = self.filter.add(digest)
        while not inserted:
            self.filter = CuckooFilter.empty(2 * self.filter.buckets)
            inserted = all(map(self.filter.add, sorted(self.keys)))

    def discard(self, digest: bytes) -> None:
        """Remove a digest if it is present."""
        if digest in self.keys:
            self.keys.remove(digest)
            self.filter.remove(digest)
