"""Document-level feature extraction for the text view of the quality classifier."""

import math
import string
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

# Character classes for byte counts. Any other byte falls into one extra catch-all class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *string.punctuation,
)
_CLASS_OF_BYTE = np.full(256, len(_BYTE_CLASSES))
for _number, _members in enumerate(_BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_members.encode())] = _number

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

N_SHAPE_FEATURES = len(_BYTE_CLASSES) + 7

# Weight of the prior, in texts, when smoothing a word's positive rate toward the global rate.
_PRIOR_TEXTS = 2
# Binning thresholds: each counts the words that shift a label's log-odds by more than that value.
_EVIDENCE_BINS = np.arange(0, 5.5, 0.5)


@dataclass(frozen=True)
class Vocabulary:
    """Label statistics for every word in the labelled texts. A tally holds (text count, positive count) per label."""

    # Word hashes, sorted in ascending order.
    hashes: np.ndarray
    tallies: np.ndarray
    # Counts across all labelled texts.
    total: np.ndarray

    def evidence(
        self, words: Collection[bytes], held_out_labels: Sequence[int | None] | None
    ) -> np.ndarray:
        """Return each word's log-odds shift per label, or zero for a word that appears in no other text.

        ``held_out_labels`` are subtracted from the counts (leave-one-out) to prevent target leakage via rare words.
        """
        hashes = word_hashes(words)
        label_counts = np.zeros((len(hashes), *self.total.shape))
        if len(self.hashes):
            indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
            held_out_counts = (
                [(label is not None, label or 0) for label in held_out_labels]
                if held_out_labels
                else 0
            )
            label_counts = (self.tallies[indices] - held_out_counts) * (
                self.hashes[indices] == hashes
            )[:, None, None]
        prior = (self.total[:, 1] + 1) / (self.total[:, 0] + 2)
        positives = label_counts[..., 1]
        negatives = label_counts[..., 0] - label_counts[..., 1]
        return np.log1p(positives / (_PRIOR_TEXTS * prior)) - np.log1p(
            negatives / (_PRIOR_TEXTS * (1 - prior))
        )


def normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def word_hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def text_features(
    text: bytes,
    vocabulary: Vocabulary,
    held_out_labels: Sequence[int | None] | None = None,
) -> np.ndarray:
    """Extract character class, length and repetition features, plus log-scaled word counts binned by evidence.

    Words with similar evidence share features, so low-resource languages benefit from training on common ones.
    """
    features = np.zeros(N_SHAPE_FEATURES, np.float32)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    class_counts = np.bincount(_CLASS_OF_BYTE, byte_counts)
    features[: len(class_counts)] = np.log1p(100 * class_counts / (len(text) + 20))

    words = normalized_words(text)
    word_counts = Counter(words)
    if n_words := len(words):
        features[len(class_counts) : N_SHAPE_FEATURES] = (
            math.log(n_words) / 2,
            math.log(len(text) / n_words),
            4 * (1 - math.log1p(len(word_counts)) / math.log1p(n_words)),
            4 * (max(word_counts.values()) - 1) / n_words,
            4 * (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
            4
            * sum(count for word, count in word_counts.items() if len(word) <= 3)
            / n_words,
        )
    evidence = np.ascontiguousarray(vocabulary.evidence(word_counts, held_out_labels).T)
    thresholds = _EVIDENCE_BINS[:, None, None]
    bin_counts = np.concatenate(
        (evidence > thresholds, evidence < -thresholds, [evidence == 0])
    ).sum(axis=2)
    return np.concatenate((features, np.log2(1 + bin_counts.ravel())), dtype=np.float32)
