"""Pack tokenized documents into training sequences of several allowed lengths."""

import base64
import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from operator import neg
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from fleetledger.llm.arrays import lengths_to_offsets
from fleetledger.llm.tasks import make_batch_builder, split_into_shards, named

# Training cost per sequence, in tokens: a fixed overhead, the sequence length, and a quadratic attention term.
DEFAULT_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}

# Pre-tokenization pattern for byte-level BPE. The group lets the regex engine match all alternatives that have no
# lookahead in one step, which cuts tokenization time by a quarter.
_CHUNK_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# The pattern's lookahead backtracks through whitespace runs and fails on a run of a million characters.
_WHITESPACE_CHUNK_CHARS = 4096

_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, doc_ids array<long>, "
    "piece_starts array<long>, piece_lengths array<int>, token_ids array<int>"
)


def load_tokenizer(path: str | os.PathLike | None = None) -> tiktoken.Encoding:
    """Load a ``.tiktoken`` rank file, defaulting to ``byte_bpe_50k`` in the ``TOKENIZER_DIR`` directory.

    The end-of-text token takes the id after the highest rank. The vocabulary ships with the job, so executors do not
    need access to the file.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            "name a .tiktoken file, or set TOKENIZER_DIR to the folder of the default one"
        )
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        path.stem,
        pat_str=_CHUNK_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def tokenize_document(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """Tokenize the text losslessly and append the end-of-text token.

    The text is split after each all-whitespace block of 4,096 characters, aligned to the start of the text, and no
    token spans a split. Texts without such a block are tokenized in one pass.
    """
    block_ends = range(_WHITESPACE_CHUNK_CHARS, len(text), _WHITESPACE_CHUNK_CHARS)
    split_points = [
        end for end in block_ends if text[end - _WHITESPACE_CHUNK_CHARS : end].isspace()
    ]
    parts = (text[start:end] for start, end in pairwise([0, *split_points, len(text)]))
    tokens = [tokenizer.encode_to_numpy(part, disallowed_special=()) for part in parts]
    return np.concatenate([*tokens, np.array([tokenizer.eot_token], np.uint32)])


@dataclass
class Bin:
    capacity: int
    used: int = 0
    items: list[int] = field(default_factory=list)


def _expected_fill(
    sizes: Sequence[int], prefix_sums: Sequence[int], start: int, capacity: int
) -> int:
    """Return the capacity used by greedily filling a bin from ``sizes[start:]``, which must be in descending order."""
    remaining = capacity
    while (start := bisect_left(sizes, -remaining, start, key=neg)) < len(sizes):
        end = bisect_right(prefix_sums, prefix_sums[start] + remaining, start) - 1
        remaining = remaining - (prefix_sums[end] - prefix_sums[start])
        start = end
    return capacity - remaining


def best_fit(lengths: Sequence[int], costs: Mapping[int, float]) -> list[Bin]:
    """Pack items of positive length into bins whose capacities are the keys of ``costs``, aiming for low total cost.

    Uses best-fit decreasing: each item, longest first, goes into the open bin it fits most tightly. If none fits, a
    new bin is opened at the capacity with the lowest cost per token, given how far the remaining items could fill it.
    Finally, each bin is resized to the cheapest capacity that holds its contents. Ties go to the earlier item, the
    earlier bin and the smaller capacity.
    """
    capacities = sorted(costs)
    order = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    sizes = [lengths[item] for item in order]
    prefix_sums = [0, *accumulate(sizes)]
    bins, open_bins = [], []
    for rank, (item, size) in enumerate(zip(order, sizes, strict=True)):
        if (best_pos := bisect_left(open_bins, (size, 0))) < len(open_bins):
            _, bin_idx = open_bins.pop(best_pos)
        else:
            unit_costs = (
                (costs[cap] / _expected_fill(sizes, prefix_sums, rank, cap), cap)
                for cap in capacities
                if cap >= size
            )
            bin_idx = len(bins)
            bins.append(Bin(min(unit_costs)[1]))
        target_bin = bins[bin_idx]
        target_bin.items.append(item)
        target_bin.used += size
        if target_bin.capacity - target_bin.used >= sizes[-1]:
            insort(open_bins, (target_bin.capacity - target_bin.used, bin_idx))
    for bin_ in bins:
        bin_.capacity = min(
            (cap for cap in capacities if cap >= bin_.used), key=costs.get
        )
    return bins


def pack_sequences(
    documents: DataFrame,
    tokenizer: tiktoken.Encoding,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    *,
    shard_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them with ``best_fit`` into sequences whose lengths are the keys of ``costs``.

    Each document is encoded with ``tokenize_document``. It is split only if it exceeds the maximum sequence length,
    into pieces of that length plus a remainder, so no tokens are dropped. Documents are randomly assigned to shards of
    ``shard_bytes`` of text. Shards are packed independently, which costs about one partially filled sequence each.

    Returns one row per sequence: sequence_id, capacity, n_tokens, token_ids (unpadded) and, for its pieces in order,
    doc_ids, piece_starts (the token offset within the document) and piece_lengths.

    A null or empty text yields just the end-of-text token, so every input row appears, including duplicates and null
    ids. Ties are broken by id and text. Other columns are ignored, and empty input gives empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    costs, max_len, build_batch = (
        dict(costs),
        max(costs),
        make_batch_builder(_SEQUENCE_SCHEMA),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard, pieces = shard.sort_by([("id", "ascending"), ("text", "ascending")]), []
        for doc_id, text in zip(
            shard["id"].to_pylist(), shard["text"].to_pylist(), strict=True
        ):
            tokens = tokenize_document(tokenizer, text or "")
            pieces += [
                (doc_id, start, tokens[start : start + max_len])
                for start in range(0, len(tokens), max_len)
            ]
        bins = best_fit([len(tokens) for _, _, tokens in pieces], costs)
        ids, starts, tokens = zip(
            *(pieces[item] for bin_ in bins for item in bin_.items), strict=True
        )
        piece_offsets = lengths_to_offsets([len(bin_.items) for bin_ in bins])
        n_tokens = [bin_.used for bin_ in bins]
        sequences = build_batch(
            (shard["shard"][0].as_py() << 32) + np.arange(len(bins)),
            [bin_.capacity for bin_ in bins],
            n_tokens,
            pa.ListArray.from_arrays(piece_offsets, pa.array(ids, pa.int64())),
            pa.ListArray.from_arrays(piece_offsets, starts),
            pa.ListArray.from_arrays(piece_offsets, [*map(len, tokens)]),
            pa.ListArray.from_arrays(
                lengths_to_offsets(n_tokens), np.concatenate(tokens).view(np.int32)
            ),
        )
        return pa.Table.from_batches([sequences])

    df = documents.select(
        named(id_column).cast("long"),
        make_valid_utf8(named(text_column).cast("string")),
    )
    return (
        split_into_shards(df.toDF("id", "text"), shard_bytes)
        .grouped()
        .applyInArrow(pack_shard, _SEQUENCE_SCHEMA)
    )
