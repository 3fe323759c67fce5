"""Word-based language identification with backoff to character n-grams.

This is the HeLI method of Jauhiainen, Lindén and Jauhiainen (2016). For a word in any language's
vocabulary, the cost in each language is its negative log frequency there. An out-of-vocabulary word
uses the mean cost of its longest known n-grams. The language with the lowest total cost is chosen.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelfpulse.functions.columns import ColumnOrName
from shelfpulse.llm.arrays import (
    expand_ranges,
    hash_ngrams,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_true_spans,
)
from shelfpulse.llm.tasks import flatten_bytes, map_batches, map_texts, iter_text_slices
from shelfpulse.llm.words import split_words
from shelfpulse.operators.joins import with_share
from shelfpulse.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Features are indexed by n-gram size; this index is reserved for whole words.
_WHOLE_WORD = 0

# Each distinct token of a slice is looked up once, so large slices save work.
_SLICE_BYTES = 2 << 20
_TOKEN_BATCHES_PER_CHUNK = 8


class _Words(NamedTuple):
    """Words stored as a flat array of code points, each padded with a space on both sides."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def in_tokens(cls, tokens: pa.Array) -> tuple["_Words", np.ndarray]:
        """Extract words (a letter, then letters or combining marks) and their token indices."""
        utf8_bytes, byte_offsets = flatten_bytes(tokens)
        padded_text = np.insert(utf8_bytes, byte_offsets, ord(" ")).tobytes().decode()
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
        is_letter = _build_code_point_mask(r"\p{L}+")[code_points]
        is_word_char = is_letter | _build_code_point_mask(r"\p{M}+")[code_points]
        starts, ends = find_true_spans(is_word_char)
        letter_starts = np.append(find_true_spans(is_letter)[0], len(code_points))
        starts = letter_starts[np.searchsorted(letter_starts, starts)]
        starts, ends = starts[starts < ends], ends[starts < ends]
        token_indices = (
            np.searchsorted(np.flatnonzero(code_points == ord(" ")), starts) - 1
        )
        return (
            cls.cut(
                np.where(is_word_char, code_points, ord(" ")), starts - 1, ends + 1
            ),
            token_indices,
        )

    @classmethod
    def cut(
        cls, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "_Words":
        return cls(
            code_points[expand_ranges(starts, ends - starts)[1]],
            lengths_to_offsets(ends - starts),
        )

    def where(self, mask: np.ndarray) -> "_Words":
        return self.cut(self.points, self.offsets[:-1][mask], self.offsets[1:][mask])

    def features(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each feature of `size`, excluding space unigrams."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        if size == _WHOLE_WORD:
            positional_hashes = mix64(expand_ranges(0, lengths)[1] << 32 | self.points)
            return np.arange(len(starts)), np.add.reduceat(
                positional_hashes, starts
            ).view(np.int64)
        margin = int(size == 1)
        word_indices, positions = expand_ranges(
            starts + margin, np.maximum(lengths - size + 1 - 2 * margin, 0)
        )
        return word_indices, hash_ngrams(self.points.astype(np.uint64), size)[
            positions
        ].view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Feature hashes (`known`) and their `costs` (one row per language), indexed by feature size."""

    languages: list[str]
    known: list[pd.Index]
    costs: list[np.ndarray]

    def identify(self, text: ColumnOrName = "text") -> Column:
        """Return a struct with the most likely `lang` of the whole text and a `score` from 0 to 1.

        The score is the language's normalized likelihood, damped because words are not
        independent. Ties go to the first language in sort order. Null texts and texts without
        letters get `und` with score 0, as do all texts if the model has no languages.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return_type = "struct<lang: string, score: double>"
        return map_texts(
            text,
            lambda texts: broadcast_model.value._identify(texts),
            return_type,
            _SLICE_BYTES,
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            word_counts, *costs = self._text_totals(texts)
            has_words = word_counts > 0
            costs = np.array(costs)[:, has_words] / np.sqrt(word_counts[has_words])
            languages[has_words] = np.array(self.languages, object)[
                costs.argmin(axis=0)
            ]
            scores[has_words] = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    def _text_totals(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word count per text, then the total cost per text for each language."""
        token_lists = split_words(texts)
        tokens = token_lists.values.dictionary_encode()
        words, word_to_token = _Words.in_tokens(tokens.dictionary)
        text_indices = offsets_to_row_indices(token_lists.offsets.to_numpy())
        token_indices = tokens.indices.to_numpy().astype(np.intp)
        for word_weights in (None, *self._word_costs(words)):
            token_totals = np.bincount(
                word_to_token, word_weights, len(tokens.dictionary)
            )
            yield np.bincount(text_indices, token_totals[token_indices], len(texts))

    def _word_costs(self, words: _Words) -> np.ndarray:
        """Return each word's cost per language, or 0 if none of its features are known."""
        pending = np.arange(len(words.offsets) - 1)
        costs = np.zeros((len(self.languages), len(pending)))
        for size in (_WHOLE_WORD, *range(len(self.known) - 1, 0, -1)):
            word_indices, hashes = words.features(size)
            feature_indices = self.known[size].get_indexer(hashes)
            word_indices = word_indices[feature_indices >= 0]
            feature_indices = feature_indices[feature_indices >= 0]
            match_counts = np.bincount(word_indices, minlength=len(pending))
            for word_costs, feature_costs in zip(costs, self.costs[size]):
                word_costs[pending] = np.bincount(
                    word_indices, feature_costs[feature_indices], len(pending)
                ) / match_counts.clip(1)
            words = words.where(match_counts == 0)
            pending = pending[match_counts == 0]
        return costs


def fit_language_model(
    docs: DataFrame,
    *,
    longest_gram: int = 5,
    max_features: int = 300_000,
    unseen_frequency: float = 1e-7,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of `docs` (text, lang).

    The model is broadcast, so it keeps only the `max_features` features that are most frequent in
    their language; rarer words are scored by their n-grams. A feature missing from a language is
    assigned `unseen_frequency`. Rows with a null in either column or without letters are skipped,
    duplicate rows count each time and other columns are ignored.
    """
    examples = docs.select("lang", "text").dropna()
    token_counts = _sum_counts(
        map_batches(examples, _count_tokens, "lang string, token string, count long")
    )
    schema = "lang string, size long, feature long, count long"
    with scratch_scope():
        feature_counts = map_batches(
            token_counts, partial(_count_features, longest_gram), schema
        )
        feature_counts = materialize(_sum_counts(feature_counts))
        frequencies = with_share(
            feature_counts, ["lang", "size"], "count", "share", salt="feature"
        )
        frequent_features = frequencies.where(col("share") > unseen_frequency).drop(
            "count"
        )
        top_features = frequent_features.orderBy(
            desc("share"), "lang", "size", "feature"
        ).limit(max_features)
        return _build_model(top_features.toArrow(), longest_gram, unseen_frequency)


@cache
def _build_code_point_mask(pattern: str) -> np.ndarray:
    """Return a boolean lookup table of the code points that match `pattern`."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    mask = np.zeros(len(code_points), bool)
    for match in regex.finditer(
        pattern, code_points.tobytes().decode("utf-32-le", "replace")
    ):
        mask[slice(*match.span())] = True
    return mask


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.columns[:-1]).agg(F.sum("count").alias("count"))


def _group_by_language(incoming: Iterator[pa.RecordBatch], batches_per_chunk: int):
    while batches := list(islice(incoming, batches_per_chunk)):
        rows = pa.Table.from_batches(batches)
        for lang in rows["lang"].unique():
            yield lang, rows.filter(pc.equal(rows["lang"], lang))


def _count_tokens(incoming: Iterator[pa.RecordBatch]):
    for lang, rows in _group_by_language(incoming, 1):
        for _, texts in iter_text_slices(rows["text"], 4 * _SLICE_BYTES):
            tokens, counts = split_words(texts).values.value_counts().flatten()
            yield pa.repeat(lang, len(tokens)), tokens, counts


def _count_features(longest_gram: int, incoming: Iterator[pa.RecordBatch]):
    for lang, rows in _group_by_language(incoming, _TOKEN_BATCHES_PER_CHUNK):
        for row_slice, tokens in iter_text_slices(rows["token"]):
            words, token_indices = _Words.in_tokens(tokens)
            word_counts = rows["count"][row_slice].to_numpy()[token_indices]
            for size in range(longest_gram + 1):
                word_indices, hashes = words.features(size)
                codes, unique_hashes = pd.factorize(hashes)
                counts = np.bincount(codes, word_counts[word_indices]).astype(np.int64)
                yield pa.repeat(lang, len(counts)), np.full(
                    len(counts), size
                ), unique_hashes, counts


def _build_model(
    features: pa.Table, longest_gram: int, unseen_frequency: float
) -> LanguageModel:
    languages = features["lang"].unique().sort()
    model = LanguageModel(languages.to_pylist(), [], [])
    for size in range(longest_gram + 1):
        rows = features.filter(pc.equal(features["size"], size))
        feature_indices, hashes = pd.factorize(rows["feature"].to_numpy())
        frequencies = np.full(
            (len(languages), len(hashes)), unseen_frequency, np.float32
        )
        frequencies[
            pc.index_in(rows["lang"], languages).to_numpy(), feature_indices
        ] = rows["share"]
        model.known.append(pd.Index(hashes))
        model.costs.append(-np.log(frequencies))
    return model
