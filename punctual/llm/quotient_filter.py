"""Counting quotient filter (Pandey et al. 2017) with vectorized construction and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from punctual.llm.arrays import lengths_to_offsets, concat_ranges

_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True, eq=False)
class QuotientFilter:
    """An exact multiset of fingerprints that stores only their low bits (the remainder).

    The high bits (the quotient) select a home slot, which is marked in ``occupied``. Remainders with the same
    quotient form a sorted run starting at or shortly after that slot, and ``run_ends`` marks the run's last slot.
    A repeated remainder is followed by the digits of ``count - 1``, in slots marked in ``counters``.
    """

    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @property
    def quotient_bits(self) -> int:
        """The number of high fingerprint bits encoded by the home slot index."""
        return len(self.occupied).bit_length() - 1

    @classmethod
    def of(cls, fingerprints: np.ndarray, fingerprint_bits: int) -> QuotientFilter:
        """Build a filter from values below ``2 ** fingerprint_bits``, where ``fingerprint_bits`` is from 2 to 62."""
        return cls._lay_out(
            *np.unique(fingerprints, return_counts=True), fingerprint_bits
        )

    @classmethod
    def merge(
        cls, filters: Iterable[QuotientFilter], fingerprint_bits: int
    ) -> QuotientFilter:
        """Combine filters of any size by merging their sorted fingerprints and summing the counts."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        return cls._lay_out(
            fingerprints[order][group_starts],
            np.add.reduceat(counts[order], group_starts),
            fingerprint_bits,
        )

    @classmethod
    def _lay_out(
        cls, sorted_fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> QuotientFilter:
        extra_counts = counts - 1
        quotient_bits = min(
            int(len(sorted_fingerprints) + np.count_nonzero(extra_counts)).bit_length(),
            fingerprint_bits - 1,
        )
        remainder_bits = fingerprint_bits - quotient_bits
        mask = (1 << remainder_bits) - 1
        slots_per_entry = 1 + sum(
            extra_counts >> shift > 0 for shift in range(0, 63, remainder_bits)
        )
        entry_indices = np.repeat(np.arange(len(sorted_fingerprints)), slots_per_entry)
        digit_indices = concat_ranges(
            np.full(len(sorted_fingerprints), -1), slots_per_entry
        )

        # Place each value in its home slot or right after the previous value, whichever is later.
        home_slots = (sorted_fingerprints >> remainder_bits)[entry_indices]
        ranks = np.arange(len(entry_indices))
        positions = ranks + np.maximum.accumulate(home_slots - ranks)
        num_slots = max(1 << quotient_bits, positions.max(initial=0) + 1)
        metadata_bits = [
            np.zeros(length, bool)
            for length in (1 << quotient_bits, num_slots, num_slots)
        ]
        result = cls(remainder_bits, *metadata_bits, np.zeros(num_slots, np.int64))
        result.occupied[home_slots] = True
        result.run_ends[positions] = np.diff(home_slots, append=-1) != 0
        result.counters[positions] = digit_indices >= 0
        result.slots[positions] = (
            np.where(
                digit_indices < 0,
                sorted_fingerprints[entry_indices],
                extra_counts[entry_indices] >> remainder_bits * digit_indices.clip(0),
            )
            & mask
        )
        return result

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        positions = concat_ranges(starts, ends - starts)
        values = self.slots[positions]
        entry_starts = np.flatnonzero(~self.counters[positions])
        fingerprints = (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
            | values[entry_starts]
        )

        bounds = np.append(entry_starts, len(positions))
        digit_indices = concat_ranges(np.full(len(entry_starts), -1), np.diff(bounds))
        partial_counts = np.where(
            digit_indices < 0, 1, values << self.remainder_bits * digit_indices.clip(0)
        )
        return fingerprints, np.diff(lengths_to_offsets(partial_counts)[bounds])

    def to_bytes(self) -> bytes:
        """Serialize a header, the packed metadata bits, and each slot in the fewest bytes that fit a remainder."""
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        metadata_bits = np.packbits(
            np.concatenate([self.occupied, self.run_ends, self.counters])
        )
        slots = (
            self.slots.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : (self.remainder_bits + 7) // 8]
        )
        return header + metadata_bits.tobytes() + slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialize a filter written by ``to_bytes``."""
        quotient_bits, remainder_bits, num_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        num_home_slots = 1 << quotient_bits
        slot_bytes = (remainder_bits + 7) // 8
        metadata_bits = np.unpackbits(body, count=num_home_slots + 2 * num_slots).view(
            bool
        )
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, :slot_bytes] = body[-num_slots * slot_bytes :].reshape(
            num_slots, slot_bytes
        )
        return cls(
            remainder_bits,
            *np.split(metadata_bits, [num_home_slots, num_home_slots + num_slots]),
            slots.view("<i8").ravel(),
        )
