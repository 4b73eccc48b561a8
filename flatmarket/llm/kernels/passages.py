"""Passage extraction, matching against suffix automata, and removal of duplicate spans."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from flatmarket.llm.kernels.automaton import (
    Automaton,
    build_automaton,
    merge_ranges,
    repeated_spans,
)
from flatmarket.llm.kernels.batches import to_record_batch, bounded_slices, iter_tuples

PASSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "is_reference": pa.bool_(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "n_words": pa.int32(),
        "text": pa.binary(),
    }
)
SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)


def cut_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each text's ``wanted`` word ranges, merging overlaps with the same ``shard`` and ``is_reference``."""
    for batch in bounded_slices(batches, "text"):
        passages = []
        for doc_id, text_hash, text, requested_ranges in iter_tuples(
            batch, "doc_id", "text_hash", "text", "wanted"
        ):
            words = text.split()
            ranges_by_target: dict[tuple[int, bool], list[tuple[int, int]]] = {}
            for shard, is_reference, start, stop in map(dict.values, requested_ranges):
                ranges_by_target.setdefault((shard, is_reference), []).append(
                    (start, stop)
                )
            for target, ranges in ranges_by_target.items():
                for start, stop in merge_ranges(sorted(ranges)):
                    passages.append(
                        (
                            *target,
                            doc_id,
                            text_hash,
                            start,
                            stop - start,
                            b" ".join(words[start:stop]),
                        )
                    )
        yield to_record_batch(passages, PASSAGE_SCHEMA)


def build_reference_automaton(references: pa.Table) -> Automaton:
    return build_automaton(iter_tuples(references, "doc_id", "text"))


def match_passages(
    passages: pa.RecordBatch | pa.Table,
    automata: Mapping[int, Automaton],
    min_words: int,
) -> pa.RecordBatch:
    """Match each passage against its shard's automaton and return duplicate spans as word offsets in the document."""
    rows = iter_tuples(passages, "shard", "doc_id", "text_hash", "start", "text")
    spans = [
        (doc_id, text_hash, offset + start, offset + stop)
        for shard, doc_id, text_hash, offset, text in rows
        for start, stop in repeated_spans(
            automata[shard], text.split(), doc_id, min_words
        )
    ]
    return to_record_batch(spans, SPAN_SCHEMA)


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace. ``spans`` must be sorted and non-overlapping."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = [
        *np.flatnonzero(np.diff(in_word, prepend=False) & in_word).tolist(),
        len(text),
    ]
    boundaries = [
        0,
        *(word_starts[word_idx] for span in spans for word_idx in span),
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
