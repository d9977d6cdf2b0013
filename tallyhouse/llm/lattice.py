"""A SentencePiece vocabulary and the lattice of all subword segmentations it allows."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tallyhouse.llm.arrays import RaggedArray, offsets_from_sizes

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} ".encode()
# A multiplier for a 64-bit Lehmer generator, from Steele and Vigna (2021).
_LEHMER_MULTIPLIER = np.uint64(0xF1357AEA2E62A9C5)


class Vocabulary:
    """A SentencePiece model's pieces as bytes, with their log probabilities and a lookup trie.

    Unigram model scores are already log probabilities. BPE model scores are merge ranks, which are
    converted to probabilities using Zipf's law.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        self.unknown_id = model.unk_id()
        self.byte_ids = np.int32(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if self.unknown_id in self.byte_ids:
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        #: Whether a byte bigram occurs in any piece, indexed by ``first << 8 | second``.
        self.spans = np.zeros(1 << 16, bool)
        self.spans[
            [a << 8 | b for piece in normal_pieces.values() for a, b in pairwise(piece)]
        ] = True
        byte_pieces = {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        bytes_by_id = normal_pieces | byte_pieces | {self.unknown_id: _UNKNOWN_SURFACE}
        self.spellings = pa.array(
            [bytes_by_id.get(piece, b"") for piece in ids], pa.large_binary()
        )
        self.sizes = pc.binary_length(self.spellings).to_numpy().astype(np.int16)

        self.log_probs = np.array([model.get_score(piece) for piece in ids])
        if (self.log_probs == self.log_probs.round()).all():
            normal_ids = np.array(list(normal_pieces))
            ranked_ids = normal_ids[
                np.argsort(-self.log_probs[normal_ids], kind="stable")
            ]
            zipf_weights = 1 / np.arange(1, len(ranked_ids) + 1)
            self.log_probs[ranked_ids] = np.log(zipf_weights / zipf_weights.sum())

        arcs, terminal_states = {}, {}
        for piece, piece_bytes in normal_pieces.items():
            state = 0
            for byte in piece_bytes:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            terminal_states[state] = piece
        self._arcs = np.int32(list(arcs))
        self.piece_of_state = np.int32(
            [terminal_states.get(state, -1) for state in range(len(arcs) + 1)]
        )

    def trie(self) -> np.ndarray:
        """Build the trie's transition table, mapping ``state << 8 | byte`` to the next state or 0.

        The table is large, so each task builds its own copy.
        """
        table = np.zeros(
            len(self.piece_of_state) << 8, np.min_scalar_type(len(self._arcs))
        )
        table[self._arcs] = np.arange(1, len(self._arcs) + 1)
        return table

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to bytes, stripping the leading space added during encoding."""
        flat_ids = ids.values.fill_null(self.unknown_id).to_numpy().view(np.uint32)
        valid_ids = np.where(flat_ids < len(self.sizes), flat_ids, self.unknown_id)
        pieces = pa.ListArray.from_arrays(ids.offsets, self.spellings.take(valid_ids))
        joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        stripped = pc.binary_replace_slice(joined, start=0, stop=1, replacement=b"")
        return pc.if_else(pc.starts_with(joined, " "), stripped, joined)


class Lattice:
    """Segmentation lattice for a batch of words, with a node per suffix and an edge per prefix piece.

    The outgoing edges of node ``n`` are ``first[n]:first[n + 1]``. For each edge, ``piece`` is its
    piece ID and ``onward`` is the first edge of its target node, or -1 at the end of a word.
    ``log_prob`` is the log probability of the edge given its source node, where a path's weight is
    the product of its piece probabilities raised to the power ``alpha``.
    """

    def __init__(
        self, words: RaggedArray, vocabulary: Vocabulary, trie: np.ndarray, alpha: float
    ):
        # Segmentations from a position depend only on the suffix, so equal suffixes share a node.
        node_ids, positions, suffix_lengths = _deduplicate_suffixes(words)
        self.first, self.piece = _find_matching_pieces(
            words.values, positions, suffix_lengths, vocabulary, trie
        )
        self.word_edges = self.first[node_ids[words.offsets[:-1]]]

        node_ids[words.offsets] = len(positions)
        targets = node_ids.take(
            positions.repeat(np.diff(self.first)) + vocabulary.sizes.take(self.piece)
        )
        self.onward = np.append(self.first[:-1], -1).astype(np.int32).take(targets)
        log_weights = (alpha * vocabulary.log_probs).take(self.piece)
        self.log_prob = self._normalized(log_weights, targets, suffix_lengths)
        self.cumulative = self._cumulative_chances()

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as ``edge``."""
        node = self.first.searchsorted(edge, "right")
        return range(self.first[node - 1], self.first[node])

    def finish_word(self, edge: int, uniform: Callable[[], float]) -> list[int]:
        """Sample a path from the target node of ``edge`` to the end of the word."""
        path = []
        while (edge := self.onward.item(edge)) >= 0:
            draw = uniform() * 2**31
            while draw >= self.cumulative.item(edge):
                edge += 1
            path.append(edge)
        return path

    def draw_paths(self, words: np.ndarray, seeds: np.ndarray) -> RaggedArray:
        """Sample a path of edges for each word in ``words``, using only that word's seed."""
        edges = self.word_edges.take(words)
        rows = np.arange(len(words))
        seeds = seeds | 1
        steps = []
        lengths = np.zeros(len(words), np.int32)
        while len(edges):
            seeds *= _LEHMER_MULTIPLIER
            draws = (seeds >> 33).astype(np.uint32)
            pending = np.flatnonzero(draws >= self.cumulative.take(edges))
            while len(pending):
                edges[pending] = candidates = edges.take(pending) + 1
                pending = pending.compress(
                    draws.take(pending) >= self.cumulative.take(candidates)
                )
            steps.append((rows, edges))
            lengths[rows], edges = len(steps), self.onward.take(edges)
            active = np.flatnonzero(edges >= 0)
            edges = np.int64(edges.take(active))
            rows = rows.take(active)
            seeds = seeds.take(active)

        offsets = offsets_from_sizes(lengths)
        path_edges = np.empty(offsets[-1], np.int64)
        for step, (rows, edges) in enumerate(steps):
            path_edges[step:][offsets.take(rows)] = edges
        return RaggedArray(path_edges, offsets)

    def _normalized(
        self, log_weights: np.ndarray, targets: np.ndarray, suffix_lengths: np.ndarray
    ) -> np.ndarray:
        """Run the backward pass, normalizing each edge by the weight of all paths from its node."""
        log_totals = np.zeros(len(suffix_lengths) + 1)
        for start, end in pairwise(
            [
                *np.flatnonzero(np.diff(suffix_lengths, prepend=0)).tolist(),
                len(suffix_lengths),
            ]
        ):
            edge_offsets = self.first[start:end]
            edges = slice(self.first[start], self.first[end])
            log_weights[edges] += log_totals.take(targets[edges])
            log_totals[start:end] = np.logaddexp.reduceat(
                log_weights[edges], edge_offsets - edges.start
            )
        log_weights -= log_totals[:-1].repeat(np.diff(self.first))
        return log_weights

    def _cumulative_chances(self) -> np.ndarray:
        """Return each node's edge CDF, scaled to 2**31 and unaffected by other words in the batch."""
        cdf = np.exp(self.log_prob)
        edges = self.first[:-1]
        last_edges = self.first[1:] - 1
        cdf[last_edges] = 1
        while len(edges):
            active = np.flatnonzero(edges + 1 < last_edges)
            edges = edges[active] + 1
            last_edges = last_edges[active]
            cdf[edges] += cdf[edges - 1]
        return (cdf * 2**31).astype(np.uint32)


def _deduplicate_suffixes(
    words: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix ID at each byte position, and the position and length of each suffix by ID.

    Words are sorted by their trailing bytes, and adjacent words share IDs for common suffixes.
    Shorter suffixes get lower IDs, so every lattice edge points to an earlier node.
    """
    starts, cursors = words.offsets[:-1], words.offsets[1:]
    order = np.lexsort(
        [words.values.take(cursors - n, mode="clip") for n in range(8, 0, -1)]
    )
    starts, cursors, suffix_ids = (
        starts.take(order),
        cursors.take(order),
        np.zeros_like(order),
    )
    ids_by_position = np.zeros(len(words.values) + 1, np.int32)
    positions = [cursors[:0]]
    num_suffixes = 0
    while len(cursors):
        cursors = cursors - 1
        is_new = np.diff(suffix_ids << 8 | words.values.take(cursors), prepend=-1) != 0
        ids_by_position[cursors] = suffix_ids = is_new.cumsum() + (num_suffixes - 1)
        positions.append(cursors.compress(is_new))
        num_suffixes += len(positions[-1])
        active = np.flatnonzero(cursors > starts)
        starts, cursors, suffix_ids = (
            starts.take(active),
            cursors.take(active),
            suffix_ids.take(active),
        )
    lengths = np.arange(len(positions), dtype=np.int32).repeat(
        [len(level) for level in positions]
    )
    return ids_by_position, np.concatenate(positions), lengths


def _find_matching_pieces(
    data: np.ndarray,
    positions: np.ndarray,
    suffix_lengths: np.ndarray,
    vocabulary: Vocabulary,
    trie: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's edge offset and each edge's piece ID, longest piece first.

    Nodes with no matching piece fall back to a single byte.
    """
    nodes = np.arange(len(positions))
    states = np.zeros(len(positions), np.int64)
    out_degree = np.zeros(len(positions), np.int16)
    matches = []
    while len(nodes):
        states = np.int64(
            trie.take(states << 8 | data.take(positions.take(nodes) + len(matches)))
        )
        piece_ids = vocabulary.piece_of_state.take(states)
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((nodes.take(matched), piece_ids.take(matched)))
        out_degree[matches[-1][0]] += 1
        active = np.flatnonzero(
            (states > 0) & (suffix_lengths.take(nodes) > len(matches))
        )
        nodes = nodes.take(active)
        states = states.take(active)
    unmatched = np.flatnonzero(out_degree == 0)
    matches.append((unmatched, vocabulary.byte_ids[data[positions[unmatched]]]))

    edge_offsets = offsets_from_sizes(np.maximum(out_degree, 1))
    next_slots = edge_offsets.copy()
    edge_pieces = np.empty(edge_offsets[-1], np.int32)
    for nodes, piece_ids in reversed(matches):
        slots = next_slots.take(nodes)
        edge_pieces[slots], next_slots[nodes] = piece_ids, slots + 1
    return edge_offsets, edge_pieces
