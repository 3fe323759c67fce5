"""Match passages within each shard, then resolve matches across the salts of skewed shards.

A salted shard forwards only what it cannot resolve locally: its distinct spans and its unmatched
spans. The second stage uses prefix filtering: with tokens globally ordered by ascending frequency,
two near-duplicates share at least one of their first few tokens. Spans are grouped by those tokens,
separately from the rest of the skewed shard, so salting does not lose any matches.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfpulse.functions.columns import named_exprs
from shelfpulse.llm.arrays import (
    find_covered_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    runs,
)
from shelfpulse.llm.compact_windows import (
    SimilarityConfig,
    Matches,
    deduplicate_spans,
    match_earlier_spans,
    find_rarest_tokens,
    get_span_starts,
    filter_by_known_tokens,
)
from shelfpulse.llm.tasks import iter_rows, map_batches, map_cogroups, map_groups
from shelfpulse.llm.words import hash_shingles
from shelfpulse.operators.joins import salted_join
from shelfpulse.sources.scratch import materialize

PASSAGE_SCHEMA = "shard long, doc_id long, start long, crowded boolean, words binary"

_MATCH_SCHEMA = (
    "doc_id long, start long, end long, source_doc_id long, similarity double"
)
_OUTCOME_SCHEMA = f"{_MATCH_SCHEMA}, shard long, is_open boolean, words binary"
_POSTING_SCHEMA = "shard long, token long, holder long, word long, occurrences long"
_CANDIDATE_PASSAGE_SCHEMA = (
    "shard long, doc_id long, start long, is_visitor boolean, words binary"
)

_WORD_BATCH_SIZE = 1 << 17
_VISITORS_AT_ONCE = 1 << 13
_HOSTS_AT_ONCE = 1 << 16

# Tokens first seen in one block of this many words share a group, to avoid fragmenting passages.
_CANDIDATE_GROUP_WORDS = 32


class _ConcatenatedPassages(NamedTuple):
    """Passages concatenated in doc_id order. `marked` holds the span starts of flagged passages."""

    shards: np.ndarray
    doc_ids: np.ndarray
    first_words: np.ndarray
    contents: tuple[bytes, ...]
    tokens: np.ndarray
    offsets: np.ndarray
    passage: np.ndarray
    marked: np.ndarray

    def places(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the doc_id and starting word offset of each span."""
        passage = self.passage[starts]
        return (
            self.doc_ids[passage],
            self.first_words[passage] + starts - self.offsets[passage],
        )

    def words(self, starts: np.ndarray, lengths: np.ndarray | int) -> list[bytes]:
        passage = self.passage[starts]
        byte_starts = 4 * (starts - self.offsets[passage])
        spans = zip(passage, byte_starts, byte_starts + 4 * lengths)
        return [self.contents[idx][start:end] for idx, start, end in spans]


@dataclass(frozen=True)
class Matcher:
    """Finds near-duplicate spans in passages whose words are encoded as 32-bit hashes."""

    shingle_words: int
    likeness: SimilarityConfig

    @property
    def stretch_words(self) -> int:
        return self.likeness.width + self.shingle_words - 1

    def tokens(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes, token_offsets = hash_shingles(mix64(words), offsets, self.shingle_words)
        return mix64(hashes), token_offsets

    def matched_spans(self, passages: DataFrame, partitions: int) -> DataFrame:
        """Find spans in `PASSAGE_SCHEMA` rows that match an earlier document. Spans may overlap."""
        outcomes = materialize(
            _map_shards(passages, partitions, self._match_shards, _OUTCOME_SCHEMA)
        )
        spans = outcomes.where("shard IS NULL").drop("shard", "is_open", "words")
        unresolved = outcomes.where("shard IS NOT NULL")
        if unresolved.isEmpty():
            return spans
        groups = self._meetings(
            unresolved.select("shard", "doc_id", "start", "is_open", "words")
        )
        tiles = self._tiles(groups)
        return spans.union(
            _map_shards(tiles, partitions, self._match_visitors, _MATCH_SCHEMA)
        )

    def _meetings(self, unresolved: DataFrame) -> DataFrame:
        """Reshard passages by candidate group. `is_visitor` marks probes, which need a match."""
        postings = materialize(
            map_groups(unresolved, "shard", self._first_holders, _POSTING_SCHEMA)
        )
        aggs = named_exprs(
            earliest="min(holder)", total="sum(occurrences)", lanes="count(*)"
        )
        shared_tokens = materialize(
            postings.groupBy("token").agg(*aggs).where("lanes > 1")
        )
        postings = materialize(
            salted_join(postings, shared_tokens, ["token"], salt="shard")
        )
        group_keys = (
            postings.where("holder = earliest")
            .groupBy("token")
            .agg(
                *named_exprs(
                    meeting=f"min(xxhash64(holder, word div {_CANDIDATE_GROUP_WORDS}))"
                )
            )
        )
        tokens = salted_join(postings, group_keys, ["token"], salt="shard")
        tokens = tokens.select("shard", "token", "earliest", "total", "meeting")
        return materialize(
            map_cogroups(
                unresolved,
                tokens,
                ["shard"],
                self._attendants,
                _CANDIDATE_PASSAGE_SCHEMA,
            )
        )

    def _tiles(self, groups: DataFrame) -> DataFrame:
        """Split each candidate group into shards that pair a block of rows with a probe batch."""
        span_count = f"length(words) div 4 - {self.stretch_words - 1}"
        count_exprs = named_exprs(
            blocks=f"ceil(sum({span_count}) / {_HOSTS_AT_ONCE})",
            parties=f"ceil(sum(if(is_visitor, {span_count}, 0)) / {_VISITORS_AT_ONCE})",
        )
        group_sizes = materialize(
            groups.groupBy("shard").agg(*count_exprs).where("parties > 0")
        )
        hash_exprs = named_exprs(
            own_block="pmod(xxhash64(doc_id, start), blocks)",
            own_party="pmod(xxhash64(start, doc_id), parties)",
        )
        target_blocks = "if(visits, sequence(0L, blocks - 1), array(own_block))"
        return (
            salted_join(groups, group_sizes, ["shard"], salt="doc_id")
            .select(
                "*",
                *hash_exprs,
                *named_exprs(party="explode(sequence(0L, parties - 1))"),
            )
            .select("*", *named_exprs(visits="is_visitor AND party = own_party"))
            .select("*", *named_exprs(block=f"explode({target_blocks})"))
            .select(
                *named_exprs(shard="xxhash64(shard, block, party)"),
                "doc_id",
                "start",
                "visits",
                "words",
            )
        )

    def _match_shards(self, batches: Iterator[pa.RecordBatch]):
        for passages in _iter_complete_shards(batches):
            flat = self._lay_out(passages)
            matches = self._match(flat, get_span_starts(flat.offsets, self.likeness))
            spans = self._spans(flat, matches)
            yield *spans, *[pa.nulls(len(spans[0]))] * 3
            yield self._unsettled(flat, matches)

    def _unsettled(self, flat: _ConcatenatedPassages, matches: Matches):
        """Return the spans in skewed shards that are unmatched or may be the source of a match."""
        is_unmatched = matches.source < 0
        distinct = deduplicate_spans(flat.tokens, flat.marked, self.likeness)
        starts = np.union1d(distinct, flat.marked[is_unmatched[flat.marked]])
        first, count = runs(starts - np.arange(len(starts)), is_unmatched[starts])
        first, nulls = starts[first], [pa.nulls(len(first))] * 3
        shards = flat.shards[flat.passage[first]]
        lengths = count - 1 + self.stretch_words
        return (
            *flat.places(first),
            *nulls,
            shards,
            is_unmatched[first],
            flat.words(first, lengths),
        )

    def _first_holders(self, salted_shard: pa.Table):
        flat = self._lay_out(iter_rows(salted_shard.to_batches()))
        signed_tokens = flat.tokens.view(np.int64)
        tokens, first, counts = np.unique(
            signed_tokens, return_index=True, return_counts=True
        )
        yield flat.shards[flat.passage[first]], tokens, *flat.places(first), counts

    def _attendants(self, salted_shard: pa.Table, token_stats: pa.Table):
        """Route runs of spans to the groups of their rarest tokens that occur in other shards."""
        if not token_stats.num_rows:
            return
        flat = self._lay_out(iter_rows(salted_shard.to_batches()))
        token_stats = token_stats.sort_by(
            [("total", "ascending"), ("token", "ascending")]
        )
        ranks = pc.index_in(
            flat.tokens.view(np.int64), token_stats["token"].combine_chunks()
        )
        ranks = ranks.fill_null(-1).to_numpy()
        earliest, groups = (
            token_stats[name].to_numpy()[ranks] for name in ("earliest", "meeting")
        )
        is_shared = ranks >= 0
        is_known = is_shared & (earliest < flat.doc_ids[flat.passage])
        probe_starts = filter_by_known_tokens(is_known, flat.marked, self.likeness)
        build_starts = filter_by_known_tokens(
            is_shared, get_span_starts(flat.offsets, self.likeness), self.likeness
        )
        build_starts = np.setdiff1d(build_starts, probe_starts, assume_unique=True)
        for is_probe, starts in ((True, probe_starts), (False, build_starts)):
            rarest = find_rarest_tokens(ranks, starts, self.likeness)
            span_idx, prefix_idx = np.nonzero(is_shared[rarest])
            group, first, end = find_covered_spans(
                groups[rarest[span_idx, prefix_idx]],
                starts[span_idx],
                starts[span_idx] + 1,
            )
            words = flat.words(first, end - first - 1 + self.stretch_words)
            yield group, *flat.places(first), np.full(len(first), is_probe), words

    def _match_visitors(self, batches: Iterator[pa.RecordBatch]):
        for passages in _iter_complete_shards(batches):
            flat = self._lay_out(passages)
            yield self._spans(flat, self._match(flat, flat.marked))

    def _lay_out(self, passages: Iterable[tuple]) -> _ConcatenatedPassages:
        """Sort and concatenate (shard, doc_id, start, flag, words) rows into flat arrays."""
        *columns, contents = zip(*sorted(passages, key=itemgetter(1, 2, 3, 4, 0)))
        shards, doc_ids, first_words, flags = map(np.array, columns)
        word_offsets = lengths_to_offsets([len(content) // 4 for content in contents])
        tokens, offsets = self.tokens(
            np.frombuffer(b"".join(contents), "<u4"), word_offsets
        )
        passage = offsets_to_row_indices(offsets)
        starts = get_span_starts(offsets, self.likeness)
        marked = starts[flags[passage[starts]]]
        return _ConcatenatedPassages(
            shards, doc_ids, first_words, contents, tokens, offsets, passage, marked
        )

    def _match(self, flat: _ConcatenatedPassages, probe_starts: np.ndarray) -> Matches:
        return match_earlier_spans(
            flat.tokens, flat.offsets, flat.doc_ids, probe_starts, self.likeness
        )

    def _spans(
        self, flat: _ConcatenatedPassages, matches: Matches
    ) -> tuple[np.ndarray, ...]:
        source_doc_ids = flat.doc_ids[flat.passage[matches.source]]
        first, count = runs(matches.source >= 0, source_doc_ids, matches.similarity)
        first, count = np.stack([first, count])[:, matches.source[first] >= 0]
        doc_ids, starts = flat.places(first)
        ends = starts + count - 1 + self.stretch_words
        return doc_ids, starts, ends, source_doc_ids[first], matches.similarity[first]


def _map_shards(
    df: DataFrame, partitions: int, func: Callable, schema: str
) -> DataFrame:
    partitioned_df = df.repartition(partitions, "shard").sortWithinPartitions("shard")
    return map_batches(partitioned_df, func, schema)


def _iter_complete_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    passages, word_count = [], 0
    for _, shard_rows in groupby(iter_rows(batches), itemgetter(0)):
        for passage in shard_rows:
            passages.append(passage)
            word_count += len(passage[-1]) // 4
        if word_count >= _WORD_BATCH_SIZE:
            yield passages
            passages, word_count = [], 0
    if passages:
        yield passages
