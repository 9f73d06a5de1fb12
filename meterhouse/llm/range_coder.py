"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict each id. Order 0 uses the id frequencies seen so far in the block. Orders 1 and 2
each predict the id that last followed the previous one or two ids, with a confidence. The predictions
are mixed linearly, using weights selected by the confidences and learned by online expectation-
maximisation. The mixture's cumulative distribution is the sum of the three, so an id is coded in a
single step. All arithmetic is exact, so the output is byte-identical on any machine.

Every block starts from fresh models and can be decoded independently. That also lets numpy code many
blocks in lockstep, one per lane. A symbol is an id's rank in its block's alphabet. Block layout:

    header    number of ids, alphabet size in bytes, CRC-32 of the ids (three little-endian uint32)
    alphabet  the sorted distinct ids, delta-encoded as uint32, split into byte planes and deflated
    code      one big-endian number within the final interval, in 32-bit words
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from meterhouse.errors import WarehouseError
from meterhouse.llm.arrays import lengths_to_offsets, concat_ranges
from meterhouse.llm.tokens import ID_TYPE

MAX_BLOCK_IDS = 1 << 14

_HEADER = struct.Struct("<III")
_FULL_RANGE = 1 << 62
_LEAST_RANGE = 1 << 30
_WORD_BITS = 32
# Probabilities are 24-bit fixed point, so the models fit in 32 bits. At least 1/128 is reserved for order 0.
_PROBABILITY_BITS = 24
_PROBABILITY_SCALE = 1 << _PROBABILITY_BITS
# Weights are initialised by model confidence and have a floor, so they never reach zero.
_INITIAL_WEIGHTS = (np.array([0.001, 0.06, 0.25, 0.45]) * _PROBABILITY_SCALE).astype(
    np.int32
)
_LEAST_WEIGHT = _PROBABILITY_SCALE >> 10
_LEARNING_SHIFT = 4
_STATES = 32
# Weights are updated on every id during warm-up, and at a fixed stride afterwards.
_SETTLING_IDS, _LEARNING_STRIDE = 256, 5
_SHARED_PROBABILITY = float(
    _PROBABILITY_SCALE - (_PROBABILITY_SCALE >> 7) - 2 * _LEAST_WEIGHT
)
_PAIR_SLOTS, _FIRST_COUNTING = 1 << 11, 200
# Number of whole blocks that fit in the CPU cache.
_CACHED_LANES = 16
# Shifts that move each `_prediction_outcomes` flag into the sign bit: lower and hit, for orders 1 and 2.
_FLAGS_TO_SIGN = np.array([29, 28, 31, 30], np.int32).reshape(2, 2, 1, 1)


class CorruptBlockError(WarehouseError):
    """Raised when stored token ids fail an integrity check."""


class _Mixer:
    """Mixing weights for orders 1 and 2, per state and lane. A leading axis of size 2 indexes these orders."""

    def __init__(self, n_lanes: int):
        states = np.arange(_STATES)
        self._weights = np.repeat(
            _INITIAL_WEIGHTS[np.stack([states >> 3, states >> 1 & 3])], n_lanes, axis=1
        )
        self._lanes = np.arange(n_lanes, dtype=np.int32)

    def share_out(
        self, states: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability masses of both predictions, and the mass per order-0 count given `totals`."""
        self._places = (states * len(self._lanes) + self._lanes).astype(np.intp)
        self._masses = masses = self._weights.take(self._places, axis=1, mode="wrap")
        return masses, _integer_divide(
            _PROBABILITY_SCALE - masses[0] - masses[1], totals
        )

    def learn(self, hit_masses: np.ndarray, widths: np.ndarray) -> None:
        """Update the weights used for each lane's latest id towards each prediction's share of its probability."""
        n_lanes = len(self._lanes)
        indices = self._places.ravel()[-n_lanes:]
        masses = self._masses.reshape(2, -1)[:, -n_lanes:]
        targets = (
            _integer_divide(hit_masses * _SHARED_PROBABILITY, widths) + _LEAST_WEIGHT
        )
        self._weights[0][indices], self._weights[1][indices] = masses + (
            (targets - masses) >> _LEARNING_SHIFT
        )


class _ContextModels:
    """The decoder's three incremental models for all lanes. See `_order0_counts` and `_predict_symbols` for encoding.

    An order-1 or order-2 entry packs the predicted symbol (from bit 2) and its confidence. From bit 16, an
    order-1 entry holds the prediction's cumulative count, and an order-2 entry holds a context check value.
    """

    def __init__(self, sizes: np.ndarray):
        n_lanes = len(sizes)
        self._sizes = sizes
        self._bounds = lengths_to_offsets(sizes)
        self._symbols = concat_ranges(np.zeros_like(sizes), sizes).astype(np.uint16)
        self._counts, self._base = np.ones(
            len(self._symbols), np.int32
        ), 2 * self._bounds[:-1].astype(np.int32)
        # Interleave each symbol's packed counts with its order-1 entry so that they share a cache line.
        self._summed = np.zeros(2 * len(self._symbols), np.int32)
        self._singles = self._summed[1:]
        self._pairs = np.zeros(n_lanes * _PAIR_SLOTS, np.int32)
        self._pair_base = np.arange(n_lanes, dtype=np.int32) * _PAIR_SLOTS
        self._places, self._slots = self._base, self._pair_base
        self._last, self._checks = np.zeros((2, n_lanes), np.int32)
        self._entries, self._cumulative = np.empty((2, 2, n_lanes), np.int32)

    def count(self, symbols: np.ndarray) -> np.ndarray:
        """Add `symbols` to the order-0 counts and return the lookup table from cumulative count to symbol."""
        for first_lane in range(0, len(self._sizes), _CACHED_LANES):
            bounds = self._bounds[first_lane : first_lane + _CACHED_LANES + 1]
            indices = symbols[:, first_lane : first_lane + _CACHED_LANES].T.copy() + (
                bounds[:-1, None] - bounds[0]
            )
            self._counts[bounds[0] : bounds[-1]] += np.bincount(
                indices.ravel(), minlength=bounds[-1] - bounds[0]
            )
            packed_counts = _summed(
                self._counts[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            cells = slice(2 * bounds[0], 2 * bounds[-1], 2)
            entries = self._singles[cells] & 0xFFFF
            prediction_counts = packed_counts.take(
                np.repeat(bounds[:-1] - bounds[0], np.diff(bounds)) + (entries >> 2)
            )
            self._summed[cells], self._singles[cells] = (
                packed_counts,
                prediction_counts & ~0xFFFF | entries,
            )
        return np.repeat(self._symbols, self._counts)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted symbols, their confidences and their cumulative counts."""
        entries = self._entries
        cumulative = self._cumulative
        np.bitwise_and(
            self._singles.take(self._places, mode="wrap", out=cumulative[0]),
            0xFFFF,
            out=entries[0],
        )
        order2_entries = self._pairs.take(self._slots, mode="wrap") ^ self._checks
        np.bitwise_and(
            order2_entries, (order2_entries - (1 << 16)) >> 31, out=entries[1]
        )
        predicted = entries >> 2
        # Every lane's first symbol has cumulative count 0, so all lanes without a prediction read one cached cell.
        self._summed.take(
            (self._base + 2 * predicted[1]) & (-predicted[1] >> 31),
            mode="wrap",
            out=cumulative[1],
        )
        return predicted, entries & 3, cumulative >> 16

    def learn(self, symbols: np.ndarray, hit_confidence: np.ndarray) -> np.ndarray:
        """Update orders 1 and 2, given the confidence of each hit, and return the symbols' `_summed` counts."""
        indices = (self._base + symbols + symbols).astype(np.intp)
        packed_counts = self._summed.take(indices, mode="wrap")
        confidence_boost = hit_confidence - (hit_confidence >> 1 & hit_confidence)
        new_entries = (symbols << 2) + 1
        self._singles[self._places] = (
            new_entries + confidence_boost[0] + (packed_counts & ~0xFFFF)
        )
        self._pairs[self._slots] = new_entries + confidence_boost[1] + self._checks
        self._places, self._slots = indices, (
            self._pair_base + _pair_slot(self._last, symbols)
        ).astype(np.intp)
        self._checks, self._last = self._last << 16, symbols
        return packed_counts


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode a batch of blocks, each holding 1 to `MAX_BLOCK_IDS` ids.

    The three models' predictions depend only on the ids, so they are precomputed for whole blocks.
    Only the weights and the interval are updated sequentially.
    """
    n_lanes = len(blocks)
    lengths = np.array([len(block) for block in blocks])
    n_steps, alphabets = int(lengths.max()), []
    packed_counts = np.empty((n_steps, n_lanes), np.int32)
    outcomes = np.empty((n_steps, n_lanes), np.uint16)
    for first_lane in range(0, n_lanes, _CACHED_LANES):
        chunk = slice(first_lane, first_lane + _CACHED_LANES)
        symbols = np.zeros((len(blocks[chunk]), n_steps), np.uint16)
        for row, block in zip(symbols, blocks[chunk], strict=True):
            alphabet, row[: len(block)] = _rank_ids(block)
            alphabets.append(alphabet)
        packed_counts[:, chunk] = _order0_counts(
            symbols, lengths_to_offsets(list(map(len, alphabets[chunk])))
        ).T
        outcomes[:, chunk] = _prediction_outcomes(symbols).T

    # Sum the interval starts per output word, and defer carry propagation to the end.
    word_sums = np.empty((n_steps + 1) * n_lanes, np.int64)
    lows = np.zeros(n_lanes, np.int64)
    ranges = np.full(n_lanes, _FULL_RANGE)
    cursors = np.arange(n_lanes)
    final_states = np.empty((2, n_lanes), np.int64)
    end_steps = set(lengths.tolist())
    for step, (starts, widths) in enumerate(
        _intervals(packed_counts, outcomes, np.array(list(map(len, alphabets)))), 1
    ):
        ranges >>= _PROBABILITY_BITS
        lows += ranges * starts
        ranges *= widths
        (renorm_lanes,) = (ranges < _LEAST_RANGE).nonzero()
        write_positions = cursors[renorm_lanes]
        word_sums[write_positions] = lows[renorm_lanes]
        lows[renorm_lanes], cursors[renorm_lanes] = 0, write_positions + n_lanes
        ranges[renorm_lanes] <<= _WORD_BITS
        if step in end_steps:
            (finished_lanes,) = (lengths == step).nonzero()
            final_states[:, finished_lanes] = (
                cursors[finished_lanes],
                lows[finished_lanes],
            )
    word_sums[final_states[0]] = final_states[1]
    return [
        _serialize_block(
            blocks[lane], alphabets[lane], word_sums[lane : last_word + 1 : n_lanes]
        )
        for lane, last_word in enumerate(final_states[0].tolist())
    ]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode a batch of blocks into token ids. Raise `CorruptBlockError` if any block is corrupt."""
    lengths, checksums, alphabets, codes = zip(
        *map(_deserialize_block, blocks), strict=True
    )
    symbols = _decode_symbols(
        codes, np.array([len(alphabet) for alphabet in alphabets]), max(lengths)
    )
    decoded = [
        alphabet.take(row[:length])
        for alphabet, row, length in zip(alphabets, symbols, lengths, strict=True)
    ]
    if tuple(map(zlib.crc32, decoded)) != checksums:
        raise CorruptBlockError("a block's ids don't match its checksum")
    return decoded


def _decode_symbols(
    codes: Sequence[np.ndarray], sizes: np.ndarray, n_steps: int
) -> Iterator[np.ndarray]:
    """Decode each code into a row of symbols, given the alphabet sizes."""
    n_lanes = len(codes)
    mixer = _Mixer(n_lanes)
    models = _ContextModels(sizes)
    words = np.concatenate(codes, dtype=np.uint32)
    cursors = lengths_to_offsets([len(code) for code in codes])[:-1] + 2
    code_values = words[cursors - 2].astype(np.int64) << _WORD_BITS | words[cursors - 1]
    ranges = np.full(n_lanes, _FULL_RANGE)
    symbols = np.empty((n_steps, n_lanes), np.uint16)
    pending_symbols = symbols[:0]
    for start, end in _count_update_periods(n_steps):
        symbol_lookup = models.count(pending_symbols)
        pending_symbols = symbols[start:end]
        totals = (sizes + start).astype(float)
        count_base = lengths_to_offsets(sizes + start)[:-1].astype(np.int32)
        max_count = (totals - 1).astype(np.int32)
        for step in range(start, end):
            predicted, confidence, cumulative = models.predict()
            masses, unit_mass = mixer.share_out(
                _mixer_state(predicted, confidence), totals
            )
            ranges >>= _PROBABILITY_BITS
            # The mask keeps table lookups in bounds for corrupt blocks and for lanes that have already finished.
            target = (code_values.view(np.uint64) // ranges.view(np.uint64)).astype(
                np.int32
            ) & (_PROBABILITY_SCALE - 1)

            # Subtract the prediction mass below the target to map it onto the order-0 cumulative counts.
            mass_below = target - unit_mass * cumulative
            swapped = (predicted[1] - predicted[0]) >> 31
            mass_below[0] -= masses[1] & swapped
            mass_below[1] -= masses[0] & ~swapped
            mass_below = np.minimum(mass_below & ~(mass_below >> 31), masses)
            count = np.minimum(
                _integer_divide(target - mass_below[0] - mass_below[1], unit_mass),
                max_count,
            )
            decoded = symbol_lookup.take(
                count_base + count, mode="wrap", out=symbols[step]
            ).astype(np.int32)

            differences = predicted - decoded
            lower = differences >> 31
            hits = (differences - 1) >> 31 ^ lower
            hit_masses = masses & hits
            starts, widths = _interval(
                models.learn(decoded, confidence & hits),
                unit_mass,
                masses & lower,
                hit_masses,
            )
            if _is_learning_step(step):
                mixer.learn(hit_masses, widths)

            code_values -= ranges * starts
            ranges *= widths
            (renorm_lanes,) = (ranges < _LEAST_RANGE).nonzero()
            read_positions = cursors[renorm_lanes]
            code_values[renorm_lanes] = code_values[
                renorm_lanes
            ] << _WORD_BITS | words.take(read_positions, mode="clip")
            ranges[renorm_lanes] <<= _WORD_BITS
            cursors[renorm_lanes] = read_positions + 1
    for first_lane in range(0, n_lanes, _CACHED_LANES):
        yield from symbols[:, first_lane : first_lane + _CACHED_LANES].copy().T


def _count_update_periods(n_steps: int) -> list[tuple[int, int]]:
    """Return the step ranges between order-0 count updates, which become less frequent as the counts converge."""
    starts = [0]
    while (start := max(_FIRST_COUNTING, 2 * starts[-1])) < n_steps:
        starts.append(start)
    return list(pairwise([*starts, n_steps]))


def _summed(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pack each symbol's count (low 16 bits) with its exclusive cumulative count in its alphabet (from bit 16)."""
    cumulative = np.cumsum(counts, dtype=np.int32) - counts
    return (
        cumulative - np.repeat(cumulative[bounds[:-1]], np.diff(bounds))
    ) << 16 | counts


def _order0_counts(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Run order 0 over whole blocks and return each symbol's `_summed` counts as of its step."""
    counts = np.ones(bounds[-1], np.int32)
    packed_counts = []
    for start, end in _count_update_periods(symbols.shape[1]):
        indices = symbols[:, start:end] + bounds[:-1, None]
        packed_counts.append(_summed(counts, bounds).take(indices, mode="wrap"))
        if end < symbols.shape[1]:
            counts += np.bincount(indices.ravel(), minlength=len(counts))
    return np.concatenate(packed_counts, axis=1)


def _predict_symbols(
    symbols: np.ndarray, slots: np.ndarray, checks: np.ndarray | None = None
) -> np.ndarray:
    """Run order 1 or 2 over whole blocks and return the low 16 bits of the `_ContextModels` entry at each step.

    After sorting by slot, the prediction for each symbol is the symbol immediately before it.
    """
    n_lanes, n_steps = symbols.shape
    sort_keys = slots.astype(np.int32) << 16 | np.arange(n_steps, dtype=np.int32)
    sort_keys.sort()
    order = (
        ((sort_keys & 0xFFFF) + np.arange(n_lanes, dtype=np.int32)[:, None] * n_steps)
        .astype(np.intp)
        .ravel()
    )
    contexts = sort_keys.ravel() & ~0xFFFF
    if checks is not None:
        contexts |= checks.take(order, mode="wrap")
    has_prediction = np.append(False, contexts[1:] == contexts[:-1])
    sorted_symbols = symbols.take(order, mode="wrap")
    has_prediction[::n_steps] = False
    hits = has_prediction[1:] & (sorted_symbols[1:] == sorted_symbols[:-1])
    sorted_entries = np.roll((sorted_symbols << 2) + 1, 1)
    sorted_entries[2:] += hits[:-1]
    sorted_entries[3:] += hits[1:-1] & hits[:-2]
    entries = np.empty_like(sorted_entries)
    entries[order] = sorted_entries * has_prediction
    return entries.reshape(n_lanes, n_steps)


def _prediction_outcomes(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol's mixer state (from bit 4) with both predictions' lower (from bit 2) and hit flags."""
    prev1, prev2 = np.zeros((2, *symbols.shape), symbols.dtype)
    prev1[:, 1:], prev2[:, 2:] = symbols[:, :-1], symbols[:, :-2]
    entries = np.stack(
        [
            _predict_symbols(symbols, prev1),
            _predict_symbols(symbols, _pair_slot(prev2, prev1), prev2),
        ]
    )
    predicted = entries >> 2
    flags = (predicted < symbols).view(np.uint8) * 4 + (predicted == symbols).view(
        np.uint8
    )
    return _mixer_state(predicted, entries & 3) << 4 | flags[0] + flags[1] * 2


def _intervals(
    packed_counts: np.ndarray, outcomes: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the interval starts and widths for each step. Steps between weight updates are mixed as one batch."""
    mixer = _Mixer(len(sizes))
    for start, end in _count_update_periods(len(packed_counts)):
        totals = (sizes + start).astype(float)
        for lo, hi in pairwise(
            [
                start,
                *(
                    step + 1
                    for step in range(start, end - 1)
                    if _is_learning_step(step)
                ),
                end,
            ]
        ):
            batch_outcomes = outcomes[lo:hi].astype(np.int32)
            masses, unit_mass = mixer.share_out(batch_outcomes >> 4, totals)
            lower_masses, hit_masses = masses & (batch_outcomes << _FLAGS_TO_SIGN >> 31)
            starts, widths = _interval(
                packed_counts[lo:hi], unit_mass, lower_masses, hit_masses
            )
            if _is_learning_step(hi - 1):
                mixer.learn(hit_masses[:, -1], widths[-1])
            yield from zip(
                starts.astype(np.int64), widths.astype(np.int64), strict=True
            )


def _interval(
    counts: np.ndarray, unit_mass: np.ndarray, lower: np.ndarray, hit: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a symbol's interval start and width from its packed counts and the lower and hit prediction masses."""
    return (
        unit_mass * (counts >> 16) + lower[0] + lower[1],
        unit_mass * (counts & 0xFFFF) + hit[0] + hit[1],
    )


def _mixer_state(predicted: np.ndarray, confidence: np.ndarray) -> np.ndarray:
    return (confidence[0] << 3) + (confidence[1] << 1) + (predicted[0] == predicted[1])


def _pair_slot(prev2: np.ndarray, prev1: np.ndarray) -> np.ndarray:
    return (prev1 + prev2 * 1265) & (_PAIR_SLOTS - 1)


def _is_learning_step(step: int) -> bool:
    return step < _SETTLING_IDS or step % _LEARNING_STRIDE == 0


def _integer_divide(dividends: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Do integer division via doubles, which is faster and still exact for integers below 2**53."""
    return (dividends / divisors).astype(np.int32)


def _rank_ids(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the rank of each id among them."""
    sorted_ids = np.sort(block)
    alphabet = sorted_ids[np.append(True, sorted_ids[1:] != sorted_ids[:-1])]
    ranks = np.empty(int(alphabet[-1]) + 1, np.uint16)
    ranks[alphabet] = np.arange(len(alphabet))
    return alphabet, ranks.take(block)


def _serialize_block(
    ids: np.ndarray, alphabet: np.ndarray, word_sums: np.ndarray
) -> bytes:
    deltas = alphabet.astype(ID_TYPE)
    deltas[1:] -= deltas[:-1]
    deflater = zlib.compressobj(wbits=9, memLevel=5, strategy=zlib.Z_RLE)
    deflated = (
        deflater.compress(deltas.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T.copy())
        + deflater.flush()
    )
    word_sums = np.ascontiguousarray(word_sums)
    low, high = (
        int.from_bytes(half.astype(">u4").tobytes())
        for half in (word_sums, word_sums >> _WORD_BITS)
    )
    code = (low + (high << _WORD_BITS)).to_bytes(4 * len(word_sums) + 4)
    return (
        _HEADER.pack(len(ids), len(deflated), zlib.crc32(ids.astype(ID_TYPE)))
        + deflated
        + code
    )


def _deserialize_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    try:
        length, alphabet_bytes, checksum = _HEADER.unpack_from(block)
        planes = np.frombuffer(
            zlib.decompress(block[_HEADER.size : _HEADER.size + alphabet_bytes]),
            np.uint8,
        )
        deltas = planes.reshape(ID_TYPE.itemsize, -1).T.ravel().view(ID_TYPE)
        code = np.frombuffer(block, ">u4", offset=_HEADER.size + alphabet_bytes)
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptBlockError(f"a block can't be read: {error}") from error
    if not 0 < len(deltas) <= length <= MAX_BLOCK_IDS or len(code) < 2:
        raise CorruptBlockError("a block's sizes are impossible")
    return length, checksum, np.cumsum(deltas, dtype=ID_TYPE), code
