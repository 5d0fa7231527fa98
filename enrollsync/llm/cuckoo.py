"""A cuckoo filter over digests (Fan et al., CoNEXT 2014), and an exact content store that uses it as a prefilter."""

from __future__ import annotations

import random
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 200

_EMPTY_SLOT = 0


class CuckooFilter:
    """Approximate membership test for digests of 12 bytes or more, with no false negatives and rare false positives.

    Each digest is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived from the other
    and the fingerprint, so fingerprints can be relocated to make room, and can be removed.
    """

    def __init__(self, slots: bytes) -> None:
        self._slots = array("H", slots)
        self.buckets = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def empty(cls, buckets: int = 16) -> CuckooFilter:
        """Create an empty filter. ``buckets`` must be a power of two."""
        return cls(bytes(2 * SLOTS_PER_BUCKET * buckets))

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._locate(digest)
        return fingerprint in self._bucket(bucket) or fingerprint in self._bucket(
            self._other(bucket, fingerprint)
        )

    def add(self, digest: bytes) -> bool:
        """Add a digest. Return False on overflow, which drops a fingerprint and requires rebuilding the filter."""
        fingerprint, bucket = self._locate(digest)
        if self._replace_in_either(bucket, fingerprint, _EMPTY_SLOT, fingerprint):
            return True
        randrange = random.Random(digest).randrange
        for _ in range(MAX_EVICTIONS):
            slot = bucket * SLOTS_PER_BUCKET + randrange(SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._replace_in_either(bucket, fingerprint, _EMPTY_SLOT, fingerprint):
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Undo one :meth:`add`. Removing a digest that was never added may remove another digest's fingerprint."""
        fingerprint, bucket = self._locate(digest)
        self._replace_in_either(bucket, fingerprint, fingerprint, _EMPTY_SLOT)

    def _locate(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) % self.buckets,
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ ((fingerprint * 0x9E3779B97F4A7C15 >> 24) % self.buckets)

    def _bucket(self, bucket: int) -> array:
        return self._slots[bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET]

    def _replace_in_either(
        self, bucket: int, fingerprint: int, old: int, new: int
    ) -> bool:
        for candidate_bucket in (bucket, self._other(bucket, fingerprint)):
            if old in (slots := self._bucket(candidate_bucket)):
                self._slots[candidate_bucket * SLOTS_PER_BUCKET + slots.index(old)] = (
                    new
                )
                return True
        return False


@dataclass
class ContentEntry:
    """A distinct content value, with its occurrence count (``copies``) and the retained document's id and length."""

    digest: bytes
    content: bytes
    doc_id: int | None
    length: int
    copies: int

    def absorb(self, other: ContentEntry) -> None:
        """Merge a duplicate entry, summing the counts. Keep the longest document, then the smallest id (nulls last)."""
        best = min(
            self,
            other,
            key=lambda entry: (-entry.length, entry.doc_id is None, entry.doc_id or 0),
        )
        self.doc_id, self.length, self.copies = (
            best.doc_id,
            best.length,
            self.copies + other.copies,
        )


class ContentStore:
    """A hash table of entries with a cuckoo filter of their digests. A bucket is searched only on a filter hit."""

    def __init__(self, digest_filter: CuckooFilter | None = None) -> None:
        self.digests = digest_filter or CuckooFilter.empty()
        self._buckets: dict[bytes, list[ContentEntry]] = defaultdict(list)

    def __iter__(self) -> Iterator[ContentEntry]:
        return (entry for bucket in self._buckets.values() for entry in bucket)

    def restore(self, entry: ContentEntry) -> None:
        """Load a persisted entry whose digest is already in the persisted filter."""
        self._bucket(entry.digest).append(entry)

    def insert(self, entry: ContentEntry) -> ContentEntry:
        """Upsert ``entry``, merging it into any existing entry with the same content, and return the stored entry."""
        matches = self._with_digest(entry.digest)
        for existing in matches:
            if existing.content == entry.content:
                existing.absorb(entry)
                return existing
        self._bucket(entry.digest).append(entry)
        if not matches and not self.digests.add(entry.digest):
            self._grow()
        return entry

    def delete(self, digest: bytes) -> None:
        """Delete any entries with this digest."""
        if self._with_digest(digest):
            bucket = self._bucket(digest)
            bucket[:] = [entry for entry in bucket if entry.digest != digest]
            self.digests.remove(digest)

    def _bucket(self, digest: bytes) -> list[ContentEntry]:
        return self._buckets[digest[10:12]]

    def _with_digest(self, digest: bytes) -> list[ContentEntry]:
        return (
            [entry for entry in self._bucket(digest) if entry.digest == digest]
            if digest in self.digests
            else []
        )

    def _grow(self) -> None:
        """Build a larger filter from the stored digests, since fingerprints cannot be rehashed into more buckets."""
        stored_digests = dict.fromkeys(entry.digest for entry in self)
        while True:
            self.digests = CuckooFilter.empty(2 * self.digests.buckets)
            if all(map(self.digests.add, stored_digests)):
                return
