"""SentencePiece encoding into several distinct sampled segmentations per text, and decoding.

Adding Gumbel noise to the log probability of every segmentation and taking the top k is sampling
without replacement (Kool et al., 2019). An A* search finds the top k without enumerating the rest:
it samples the maximum perturbed score of a whole set of paths, and expands only the best set.
"""

import heapq
import math
import os
import random
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.arrays import (
    RaggedArray,
    enumerate_ranges,
    combine_hashes,
    offsets_from_sizes,
    split_batches,
)
from tallyhouse.llm.frames import read_corpus_table, text_or_empty
from tallyhouse.llm.lattice import Lattice, Vocabulary
from tallyhouse.schemas import BOOLEAN, DOUBLE, INT, schema

MODEL_FILE = "piece_bpe_32k.model"
NUM_SAMPLES = 4
ALPHA = 0.5

_MAX_BATCH_BYTES = 1 << 18
_RESULT_SCHEMA = schema(
    sample=INT,
    ids=ArrayType(INT, containsNull=False),
    log_prob=DOUBLE,
    log_inclusion=DOUBLE,
    round_trips=BOOLEAN,
)


def sample_segmentations(
    docs: DataFrame,
    model_path: str | None = None,
    samples: int = NUM_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each text, or all of them if it has fewer.

    Each output row has ``doc_id``, the zero-based ``sample`` index, the piece ``ids``, their
    ``log_prob`` among the text's segmentations and ``log_inclusion``: the log of the inclusion
    probability, whose inverse is an unbiased importance weight. ``round_trips`` is true if the ids
    decode to the text, which isn't normalized. A smaller ``alpha`` gives more diverse samples.

    The noise is seeded by ``doc_id`` and ``seed``, so results are deterministic across task retries
    and partitionings. No shuffle is needed. The model defaults to the one in ``$TOKENIZER_DIR``.

    A null or empty text yields one sample with no ids, and long texts are not truncated. A null id
    is a valid seed, and duplicate rows get the same samples. Other columns are ignored, and empty
    input gives empty output.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("at least one sample is needed, and alpha cannot be negative")
    seeded_docs = docs.select(
        "doc_id", text_or_empty(), F.xxhash64("doc_id", F.lit(seed)).alias("seed")
    )
    return seeded_docs.mapInArrow(
        partial(_encode_batches, _load_vocabulary(model_path), samples, alpha),
        StructType([seeded_docs.schema["doc_id"], *_RESULT_SCHEMA]),
    )


def decode(ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control ids produce no text, and a null or out-of-vocabulary id decodes to the unknown piece.
    Byte pieces that aren't valid UTF-8 become U+FFFD.
    """
    vocabulary = _load_vocabulary(model_path)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.spell(id_lists).cast(pa.binary())

    return F.when(ids.isNotNull(), F.make_valid_utf8(decode_ids(ids).cast("string")))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four distinct sampled encodings of each document, with their inclusion scores."""
    return sample_segmentations(read_corpus_table(spark, data_dir, "documents"))


def _load_vocabulary(model_path: str | None) -> Vocabulary:
    return Vocabulary(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def _encode_batches(
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode_batch = partial(_encode_batch, vocabulary, vocabulary.trie(), samples, alpha)
    return map(encode_batch, split_batches(batches, _MAX_BATCH_BYTES))


def _encode_batch(
    vocabulary: Vocabulary,
    trie: np.ndarray,
    samples: int,
    alpha: float,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.large_binary())
    seeds = batch["seed"].to_numpy().view(np.uint64)
    words, distinct_words = _split_words(texts, vocabulary)
    lattice = Lattice(distinct_words, vocabulary, trie, alpha)

    # Pre-sample the random paths that the searches will need for the whole batch at once.
    word_rows, word_positions = enumerate_ranges(words.sizes)
    word_seeds = combine_hashes(seeds[word_rows], word_positions)
    sampled_paths = [
        lattice.draw_paths(words.values, combine_hashes(word_seeds, n))
        for n in range(samples)
    ]
    results = [
        (row, *sample)
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist()))
        for sample in _AStarSearch(lattice, seeds.item(row)).run(
            sampled_paths, start, end
        )
    ]
    rows, ranks, paths, log_probs, log_inclusions = zip(*results)
    ids = pa.ListArray.from_arrays(
        offsets_from_sizes([len(path) for path in paths]),
        lattice.piece.take(np.concatenate(paths)),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(list(rows)),
            "sample": np.int32(ranks),
            "ids": ids,
            "log_prob": np.float64(log_probs),
            "log_inclusion": np.float64(log_inclusions),
            "round_trips": pc.equal(vocabulary.spell(ids), texts.take(list(rows))),
        }
    )


def _split_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[RaggedArray, RaggedArray]:
    """Dictionary-encode words, returning each text's word ids and each distinct word's bytes.

    Each non-empty text is prefixed with a space. A word boundary falls wherever no piece can span
    two adjacent bytes, so every segmentation passes through it.
    """
    prefixed_texts = [b" " + text if text else b"" for text in texts.to_pylist()]
    data = b"".join(prefixed_texts)
    text_offsets = offsets_from_sizes([len(text) for text in prefixed_texts])
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.spans.take(
        byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        texts.type, len(word_offsets) - 1, buffers
    ).dictionary_encode()
    dictionary_offsets = offsets_from_sizes(
        pc.binary_length(encoded.dictionary).to_numpy()
    )
    dictionary_bytes = np.frombuffer(
        encoded.dictionary.buffers()[2] or b"", np.uint8, dictionary_offsets[-1]
    )
    first_word_indices = word_offsets.searchsorted(text_offsets)
    return RaggedArray(np.int64(encoded.indices), first_word_indices), RaggedArray(
        dictionary_bytes, dictionary_offsets
    )


class _PathDeviations(NamedTuple):
    """The segmentations that first deviate from a known ``path`` at one of its edges ``first:end``.

    If ``turn`` is set, they deviate at index ``first`` by taking that edge.
    """

    path: np.ndarray
    #: Negative log probability of each prefix of the path.
    costs: np.ndarray
    first: int
    end: int
    turn: int | None = None


class _AStarSearch:
    """A* search over one text's segmentations. A path set's priority is its best perturbed score.

    That priority is exact, so the search descends directly from the top set to its best path, which
    is an ordinary random sample from the set. The remaining subsets go on the priority queue.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self.lattice = lattice
        self.random = random.Random(seed).random
        self.agenda, self.arrivals = [], count()

    def run(
        self, sampled_paths: list[RaggedArray], start: int, end: int
    ) -> Iterator[tuple]:
        """Yield the rank, edges, log probability and log inclusion probability of each sample.

        Each entry of ``sampled_paths`` gives at most one sample. The text consists of the words
        ``start:end`` of each entry.
        """
        results, score, prefix = [], self._gumbel(), []
        for edges, word_starts in sampled_paths:
            if results:
                priority, _, best_deviations = heapq.heappop(self.agenda)
                score = -priority
                prefix = self._expand(best_deviations, -priority)
            completed_prefix = prefix and prefix + self.lattice.finish_word(
                prefix[-1], self.random
            )
            next_word = start + sum(
                self.lattice.onward.item(edge) < 0 for edge in completed_prefix
            )
            suffix = edges[word_starts.item(next_word) : word_starts.item(end)]
            path = np.concatenate([np.int64(completed_prefix), suffix])
            costs = np.zeros(len(path) + 1)
            np.negative(self.lattice.log_prob.take(path)).cumsum(out=costs[1:])
            results.append((path, 0.0 - costs.item(-1)))
            self._push(_PathDeviations(path, costs, len(prefix), len(path)), score)
            if not self.agenda:
                break
        # A path is included if its perturbed score exceeds that of the best excluded path.
        threshold = -self.agenda[0][0] if self.agenda else -math.inf
        for rank, (path, log_prob) in enumerate(results):
            yield rank, path, log_prob, _log_gumbel_survival(threshold - log_prob)

    def _expand(self, deviations: _PathDeviations, score: float) -> list[int]:
        """Return the set's best path through its deviating edge, and enqueue the other subsets."""
        path, costs, first, end, branch_edge = deviations
        depth = first
        if branch_edge is None:
            low, high = costs.item(first), costs.item(end)
            sampled_cost = low - math.log1p(self.random() * math.expm1(low - high))
            depth = (
                int(
                    costs.searchsorted(
                        min(sampled_cost, math.nextafter(high, 0)), "right"
                    )
                )
                - 1
            )
            path_edge = path.item(depth)
            alternatives = [
                edge for edge in self.lattice.siblings(path_edge) if edge != path_edge
            ]
            branch_edge = max(
                alternatives,
                key=lambda edge: self.lattice.log_prob.item(edge) + self._gumbel(),
            )
            self._push(_PathDeviations(path, costs, first, depth), score)
            self._push(_PathDeviations(path, costs, depth + 1, end), score)
            for alternative in alternatives:
                if alternative != branch_edge:
                    self._push(
                        _PathDeviations(path, costs, depth, depth + 1, alternative),
                        score,
                    )
        return [*path[:depth].tolist(), branch_edge]

    def _push(self, deviations: _PathDeviations, upper_bound: float) -> None:
        """Enqueue a path set, unless it is empty, with a Gumbel score truncated at ``upper_bound``."""
        _, costs, first, end, branch_edge = deviations
        if branch_edge is not None:
            log_prob_deviate = self.lattice.log_prob.item(branch_edge)
        elif (log_prob_on_path := costs.item(first) - costs.item(end)) < 0:
            log_prob_deviate = math.log(-math.expm1(log_prob_on_path))
        else:
            return
        raw_score = log_prob_deviate - costs.item(first) + self._gumbel()
        score = min(raw_score, upper_bound) - math.log1p(
            math.exp(-abs(raw_score - upper_bound))
        )
        heapq.heappush(self.agenda, (-score, next(self.arrivals), deviations))

    def _gumbel(self) -> float:
        return -math.log(-math.log(self.random() or math.ulp(0)))


def _log_gumbel_survival(margin: float) -> float:
    """Return the log probability that Gumbel noise exceeds ``margin``."""
    return (
        -margin if margin > 40 else math.log(-math.expm1(-math.exp(-max(margin, -40))))
    )
