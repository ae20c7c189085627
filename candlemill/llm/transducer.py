"""Byte-pair encoding (BPE) as a finite-state transducer, and streaming decoding of tokens to text."""

import base64
import struct
from collections.abc import Iterable, Iterator, Sequence

from candlemill.llm.tasks import BoundedCache

_UNMERGEABLE = 2**32
_ID_BYTES = 4


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file, which has one base64-encoded token and its rank per line."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class MergeTransducer:
    """Encodes bytes to token ids, packed as little-endian 32-bit integers.

    Merges never cross a token boundary of the final encoding. A nondeterministic transducer can therefore treat any
    byte as a candidate token start and emit the encoding of the preceding input; the candidate stays valid while the
    bytes from there on are a prefix of some token. The deterministic transducer tracks all valid candidates and emits
    their common prefix. Its state is the pending bytes, a lookahead bounded by the vocabulary rather than by the
    input (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

    The full transducer would be huge, so arcs are compiled lazily.
    """

    def __init__(self, ranks: dict[bytes, int], cache_mb: float = 96):
        self._ranks = ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._arcs = BoundedCache(self._compile_arc, 0.6 * cache_mb)
        self._final_outputs = BoundedCache(self._merge, 0.35 * cache_mb)
        self._outputs = BoundedCache(self._with_size, 0.05 * cache_mb)

    def encode(self, piece: bytes) -> bytes:
        """Encode one pre-token. As in tiktoken, merging is skipped if it is already in the vocabulary."""
        if piece in self._ranks:
            return struct.pack("<I", self._ranks[piece])
        arcs, output, start = self._arcs, [], 0
        for end in range(1, len(piece) + 1):
            ids, size = arcs[piece[start:end]]
            if size:
                output.append(ids)
                start += size
        output.append(self._final_outputs[piece[start:]])
        return b"".join(output)

    def lookahead(self) -> int:
        """Return the maximum lookahead, in bytes, of the arcs compiled so far."""
        return max(map(len, self._arcs), default=0)

    def _compile_arc(self, pending: bytes) -> tuple[bytes, int]:
        """Given a state plus one input byte, return the ids that are safe to emit and how many bytes they cover."""
        common_prefix = None
        for start in range(len(pending)):
            if pending[start:] in self._beginnings:
                candidate = self._final_outputs[pending[:start]]
                common_prefix = candidate if common_prefix is None else common_prefix
                while not candidate.startswith(common_prefix):
                    common_prefix = common_prefix[:-_ID_BYTES]
                if not common_prefix:
                    break
        return self._outputs[common_prefix]

    def _with_size(self, ids: bytes) -> tuple[bytes, int]:
        return ids, sum(self._sizes[rank] for (rank,) in struct.iter_unpack("<I", ids))

    def _merge(self, pending: bytes) -> bytes:
        """Encode a state at end of input by merging the lowest-ranked, leftmost pair until no merge applies."""
        get_rank = self._ranks.get
        parts = [pending[i : i + 1] for i in range(len(pending))]
        pair_ranks = [
            get_rank(pending[i : i + 2], _UNMERGEABLE) for i in range(len(pending) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _UNMERGEABLE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _UNMERGEABLE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _UNMERGEABLE)
        return struct.pack(f"<{len(parts)}I", *map(get_rank, parts))


def _advance_utf8_state(remaining: int, byte: int) -> int:
    """Consume one byte and return how many continuation bytes the current UTF-8 character still needs."""
    if byte & 0xC0 == 0x80:
        return max(remaining - 1, 0)
    return (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte <= 0xF4 else 0


def decode_stream(
    tokens: dict[int, bytes], blocks: Iterable[Sequence[int]]
) -> Iterator[str]:
    """Decode blocks of token ids incrementally, yielding each block's text as it arrives.

    If a block ends mid-character, the incomplete bytes are buffered for the next block. Malformed bytes and a
    truncated final character become U+FFFD, just as if all bytes were decoded at once.
    """
    pending = b""
    for block in blocks:
        data = pending + b"".join(map(tokens.__getitem__, block))
        # UTF-8 resynchronises at every lead byte, so the last three bytes determine the decoder state.
        remaining, char_start = 0, len(data)
        for i in range(max(len(data) - 3, 0), len(data)):
            if data[i] & 0xC0 != 0x80:
                char_start = i
            remaining = _advance_utf8_state(remaining, data[i])
        boundary = char_start if remaining else len(data)
        pending = data[boundary:]
        yield data[:boundary].decode(errors="replace")
    if pending:
        yield pending.decode(errors="replace")
