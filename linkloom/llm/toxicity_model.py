"""The toxicity network: how words become its inputs, how it is trained, and how it scores a text.

Each word is the embedding of the word itself beside the summed embeddings of its character n-grams, which carry over
to spellings that were never seen. The recurrent network reads every overlapping window of a text, and the text is as
toxic as its worst window. Labels belong to whole texts, so training follows the gradient through that one window.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.errors import InputError
from linkloom.llm.arrays import ArrowColumn, RaggedArray, sigmoid
from linkloom.llm.optimizer import Adam, Weights, sum_by_row
from linkloom.llm.recurrent import ForwardPass, init_weights
from linkloom.llm.words import TokenizedTexts, hash_words

# For each kind of input, one row per distinct word: first of the hashes of its units, then of their embedding rows.
_Units = dict[str, RaggedArray]

_NGRAM_BYTES = 6
_WINDOWS_PER_BATCH = 512

# Before the labels are seen, about so many units are expected to mark a text as toxic.
_EXPECTED_MARKERS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """The network's size and training.

    `known_units` words, and as many n-grams, get an embedding of `features` numbers. `label_noise` is the share of
    harmless texts taken to be marked toxic, which the network need not explain. `input_noise` blurs the inputs in
    training, so that it cannot learn texts by heart from faint differences.
    """

    window: int = 32
    stride: int = 24
    known_units: int = 4096
    features: int = 6
    hidden: int = 8
    steps: int = 200
    batch_texts: int = 32
    learning_rate: float = 0.03
    label_noise: float = 0.02
    input_noise: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window:
            raise InputError(
                f"the stride must lie between 1 and the window of {self.window} words"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """`known` holds the sorted hashes of the words, and of the n-grams, that have an embedding."""

    settings: ToxicitySettings
    known: dict[str, np.ndarray]
    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: ArrowColumn,
        labels: np.ndarray,
        prior: float,
        settings: ToxicitySettings,
    ) -> ToxicityModel:
        """Train on a sample of a corpus in which the share `prior` is toxic.

        Without words from both classes there is nothing to learn, and every text with words scores that share.
        """
        words = TokenizedTexts.of(texts)
        # One of each set of near copies is enough; many would make their incidental words look like evidence.
        _, distinct = np.unique(words.shingles(3).reduce(np.minimum), return_index=True)
        distinct = distinct[words.ids.lengths[distinct] > 0]
        words = TokenizedTexts(words.vocabulary, words.ids.take(distinct))
        labels = labels[distinct]

        random = np.random.default_rng(settings.seed)
        known = {}
        arrays = init_weights(2 * settings.features, settings.hidden, random)
        arrays["output_bias"][0] = np.log(prior / (1 - prior))
        for kind, units in _extract_units(words.vocabulary).items():
            known[kind], evidence = _select_informative_units(
                units, words.ids, labels, settings.known_units
            )
            arrays[kind] = np.outer(
                evidence, random.choice([-1.0, 1.0], settings.features)
            )
        model = cls(settings, known, Weights.of(arrays))
        if 0 < labels.sum() < len(labels):
            model._train(words, labels, prior, random)
        return model

    def scores(self, texts: ArrowColumn) -> np.ndarray:
        """The probability that each text is toxic; 0 for a text without words."""
        words = TokenizedTexts.of(texts)
        windows = words.ids.windows(self.settings.window, self.settings.stride, fill=-1)
        logits = self._logits(
            self._embed(self._look_up(words.vocabulary)), windows.values
        )
        return sigmoid(
            windows.holding(logits).reduce(np.maximum).astype(np.float64)
        ) * (words.ids.lengths > 0)

    def _train(
        self,
        words: TokenizedTexts,
        labels: np.ndarray,
        prior: float,
        random: np.random.Generator,
    ) -> None:
        """Batches hold both classes equally, and are weighted back to their true shares.

        The embeddings follow their plain gradient. Adam would move a word seen once as far as one seen in every batch.
        """
        settings = self.settings
        weights = self.weights.arrays()
        optimizer = Adam(self.weights)
        all_units = self._look_up(words.vocabulary)
        half = settings.batch_texts // 2
        is_toxic = np.repeat([False, True], half)
        importance = (np.where(is_toxic, prior, 1 - prior) / half).astype(np.float32)
        for step in range(settings.steps):
            drawn = np.concatenate(
                [
                    random.choice(np.flatnonzero(labels == label), half)
                    for label in (0, 1)
                ]
            )
            texts = words.ids.take(drawn)
            used, ids = np.unique(texts.values, return_inverse=True)
            units = {kind: rows.take(used) for kind, rows in all_units.items()}
            vectors = self._embed(units)
            worst = self._worst_windows(vectors, texts.holding(ids)).T

            inputs = vectors[worst]
            inputs += settings.input_noise * random.standard_normal(
                inputs.shape, np.float32
            )
            reading = ForwardPass(weights, inputs, worst >= 0, for_training=True)
            toxic = sigmoid(reading.logits) + 1e-12
            truly_toxic = (
                is_toxic * toxic / (toxic + settings.label_noise * (1 - toxic))
            )
            gradients, d_inputs = reading.backward(importance * (toxic - truly_toxic))

            rate = settings.learning_rate * min(1, 2 * (1 - step / settings.steps))
            d_vectors = sum_by_row(worst[worst >= 0], d_inputs[worst >= 0], len(used))
            for (kind, rows), d_words in zip(
                units.items(), np.split(d_vectors, len(units), axis=1)
            ):
                weights[kind] -= rate * sum_by_row(
                    rows.values, d_words[rows.owners()], len(weights[kind])
                )
                gradients[kind] = np.zeros_like(weights[kind])
            optimizer.step(gradients, rate)

    def _worst_windows(self, vectors: np.ndarray, texts: RaggedArray) -> np.ndarray:
        windows = texts.windows(self.settings.window, self.settings.stride, fill=-1)
        worst_first = np.lexsort(
            (-self._logits(vectors, windows.values), windows.owners())
        )
        return windows.values[worst_first[windows.starts]]

    def _look_up(self, vocabulary: pa.Array) -> _Units:
        def rows_of(units: RaggedArray, known: np.ndarray) -> RaggedArray:
            rows = pc.index_in(units.values, pa.array(known))
            return RaggedArray(
                rows.drop_null().to_numpy(),
                units.holding(rows.is_valid().to_numpy(False)).reduce(),
            )

        return {
            kind: rows_of(units, self.known[kind])
            for kind, units in _extract_units(vocabulary).items()
        }

    def _embed(self, units: _Units) -> np.ndarray:
        """One input vector per word, and a last one of zeros for padding."""
        weights = self.weights.arrays()
        sums = [
            rows.holding(weights[kind].take(rows.values, axis=0)).reduce()
            for kind, rows in units.items()
        ]
        return np.pad(np.hstack(sums), ((0, 1), (0, 0)))

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        weights = self.weights.arrays()
        batches = np.array_split(
            windows.T, len(windows) // _WINDOWS_PER_BATCH + 1, axis=1
        )
        return np.concatenate(
            [
                ForwardPass(weights, vectors.take(batch, axis=0), batch >= 0).logits
                for batch in batches
            ]
        )


def _extract_units(vocabulary: pa.Array) -> _Units:
    """Each word without its outer punctuation, and the n-gram that ends at each of its bytes."""
    bare = pc.ascii_trim(vocabulary, string.punctuation)
    letters = RaggedArray.from_binary(bare.cast(pa.binary()), np.uint8)
    ngrams = letters.values.astype(np.uint64)
    for _ in range(_NGRAM_BYTES - 1):
        ngrams = np.roll(ngrams, 1)
        ngrams[letters.starts[letters.lengths > 0]] = 0
        ngrams <<= 8
        ngrams |= letters.values
    return {
        "words": RaggedArray(hash_words(bare), np.ones(len(bare), np.int64)),
        "ngrams": letters.holding(ngrams),
    }


def _select_informative_units(
    units: RaggedArray, texts: RaggedArray, labels: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of the most telling, then the most common units, and how far from zero each embedding starts.

    That is the chance, given the texts that hold the unit, that it makes a harmless label ten times less likely. A
    toxic text counts fully for its most suspect unit and in proportion for the others, which clears the bystanders.
    From this start the network finds one insult in a long text at once, which takes random embeddings very many steps.
    """
    distinct, dense = np.unique(units.values, return_inverse=True)
    units, (harmless, toxic, blame) = units.holding(dense), np.zeros((3, len(distinct)))
    for text, label in enumerate(labels):
        (toxic if label else harmless)[units.take(texts[text]).values] += 1
    share = (labels.sum() + 1) / (len(labels) + 2)

    def log_ratio(toxic_texts: np.ndarray) -> np.ndarray:
        return toxic_texts * np.log((1 - (1 - share) / 10) / share) - harmless * np.log(
            10
        )

    suspicion = np.maximum(log_ratio(toxic), 0)
    for text in np.flatnonzero(labels):
        held = units.take(texts[text]).values
        blame[held] += suspicion[held] / suspicion[held].max(initial=1e-9)
    evidence = sigmoid(
        log_ratio(blame) - np.log(len(distinct) / _EXPECTED_MARKERS + 100)
    )
    chosen = np.sort(
        np.argsort(-(evidence * len(labels) + harmless + toxic), kind="stable")[:most]
    )
    return distinct[chosen], evidence[chosen]
