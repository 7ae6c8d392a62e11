"""Word-level substring deduplication using suffix automata and matching statistics.

The corpus is matched against itself. `repeats` partitions it into shards, and each shard is indexed
by a suffix automaton (Blumer et al. 1985) of the word sequences that occur in it more than once.
Streaming passages through their shard's automaton gives the length of the longest match ending at
each word. Matches of at least the minimum length are removed.

The automata are broadcast if their measured size is small enough. Otherwise, the same join sends
each automaton only to the task that processes its passages.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.llm import arrays, repeats
from quayside.llm.corpus import text_bytes, unpack_rows
from quayside.operators.joins import lookup_join
from quayside.plans.parallel import get_parallelism
from quayside.plans.scratch import materialize, staged

_AUTOMATA_SCHEMA = "shard bigint, words binary, states binary, edges binary"

# Size tasks by shard count, not file size: building an automaton costs far more than reading a shard.
_SHARDS_PER_TASK = 32


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    shard_bytes: int = 1 << 18,
    crowd: int = repeats.HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within a document. `docs` must contain `doc_id` and `text`. The result adds `n_words`,
    the removed `spans` (zero-based word positions, `stop` exclusive) and `kept_text`, the remaining
    words joined by single spaces. Existing columns with those names are replaced.

    Every row is returned. A null or empty text has zero words, and long texts are not truncated.
    Ids may be null or non-unique; a duplicate row counts as another occurrence of its text.
    `shard_bytes` (the average shard size) and `crowd` (the hot anchor threshold) do not affect the
    result. Empty input gives empty output.
    """
    search = partial(_search_shards, min_words=min_words)
    rows = repeats.with_repeated_spans(
        docs, repeats.WORDS, min_words, search, shard_bytes, crowd
    )
    remove_spans_udf = arrays.blockwise_udf(
        _remove_word_spans, "struct<n_words: bigint, kept: binary>", arrays.WORD_BLOCK
    )
    return unpack_rows(
        rows.withColumn("cut", remove_spans_udf(text_bytes("row.text"), "spans")),
        n_words=col("cut.n_words"),
        spans=col("spans"),
        kept_text=col("cut.kept").cast("string"),
    )


class Automaton(NamedTuple):
    """A serialized suffix automaton, pruned to accept only repeated sequences.

    `words` is the space-separated vocabulary. `states` holds three int32 rows: suffix links, maximum
    lengths and out-degrees. `edges` holds two, word ids and target states, ordered by source state.
    """

    words: bytes
    states: bytes
    edges: bytes

    @classmethod
    def of_repeats(cls, texts: pa.Array, copies: np.ndarray) -> "Automaton":
        """Build an automaton of the word sequences repeated in `texts`, counting their `copies`."""
        words = arrays.split_words(texts)
        # Append a unique separator to each text so that matches cannot cross text boundaries.
        ends = words.offsets[1:]
        symbols = np.insert(words.ids, ends, -1 - np.arange(len(texts)))
        is_duplicated = np.insert(
            np.repeat(copies > 1, np.diff(words.offsets)), ends, False
        )
        transitions, links, lengths, prefix_states = _build_suffix_automaton(
            symbols.tolist()
        )

        # A state has multiple end positions if and only if it is the target of a suffix link.
        is_repeated = np.zeros(len(transitions), bool)
        is_repeated[links[1:]] = is_repeated[prefix_states[is_duplicated]] = True
        new_state_ids = np.cumsum(is_repeated) - 1

        sources = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        labels = np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int64
        )
        edge_mask = is_repeated[sources] & is_repeated[targets]
        degrees = np.bincount(sources[edge_mask], minlength=len(transitions))
        return cls(
            b" ".join(
                words.vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
            ),
            np.array([new_state_ids[links], lengths, degrees], "<i4")[
                :, is_repeated
            ].tobytes(),
            np.array(
                [labels[edge_mask], new_state_ids[targets[edge_mask]]], "<i4"
            ).tobytes(),
        )

    def matching_statistics(self, texts: Sequence[Sequence[bytes]]) -> np.ndarray:
        """Return the length of the longest accepted sequence ending at each word of `texts`."""
        states = np.frombuffer(self.states, "<i4").reshape(3, -1)
        labels, targets = (
            np.frombuffer(self.edges, "<i4").reshape(2, -1).astype(np.int64)
        )
        links, lengths, degrees = states.tolist()
        num_states = len(links)
        edge_keys = labels * num_states + np.repeat(np.arange(num_states), degrees)
        get_transition = dict(
            zip(edge_keys.tolist(), targets.tolist(), strict=True)
        ).get
        get_label = {
            word: word_id * num_states
            for word_id, word in enumerate(self.words.split())
        }.get

        match_lengths = []
        for words in texts:
            state = match_length = 0
            for word in words:
                label = get_label(word, -num_states)
                while (target := get_transition(label + state)) is None and state:
                    state = links[state]
                    match_length = lengths[state]
                if target:
                    state = target
                    match_length += 1
                match_lengths.append(match_length)
        return np.array(match_lengths, np.int64)


def _build_suffix_automaton(
    symbols: list[int],
) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
    """Return each state's transitions, suffix link and maximum length, and each prefix's state."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    prefix_states = []
    last = 0
    for length, symbol in enumerate(symbols, 1):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(length)
        prefix_states.append(last)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, np.array(links), np.array(lengths), np.array(prefix_states)


def _search_shards(shards: DataFrame, min_words: int) -> DataFrame:
    find_matches = partial(_match_passages, min_words=min_words)
    with staged(shards) as staged_shards:
        shards = staged_shards.repartition(
            max(
                get_parallelism(staged_shards),
                staged_shards.count() // _SHARDS_PER_TASK,
            ),
            "shard",
        )
        with staged(shards.mapInArrow(_build_automata, _AUTOMATA_SCHEMA)) as automata:
            joined = lookup_join(shards, automata, ["shard"], "inner")
            return materialize(
                joined.mapInArrow(find_matches, repeats.SEARCH_RESULT_SCHEMA)
            )


def _build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, passages in zip(
            batch["shard"].to_pylist(), batch["passages"], strict=True
        ):
            texts, copies = map(passages.values.field, ("content", "copies"))
            automaton = Automaton.of_repeats(texts, copies.to_numpy())
            yield pa.RecordBatch.from_pylist([{"shard": shard, **automaton._asdict()}])


def _match_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, passages in enumerate(batch["passages"]):
            automaton = Automaton(
                *(batch[name][row].as_py() for name in Automaton._fields)
            )
            texts = [
                text.split() for text in passages.values.field("content").to_pylist()
            ]
            match_lengths = automaton.matching_statistics(texts)
            starts = np.flatnonzero(match_lengths >= min_words) - min_words + 1
            offsets = arrays.lengths_to_offsets([len(words) for words in texts])
            yield repeats.build_search_result(
                passages.values, starts, offsets, min_words
            )


def _remove_word_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    word_counts, kept_texts = [], []
    for text, spans_to_remove in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        words = text.split()
        word_counts.append(len(words))
        kept_texts.append(
            b" ".join(
                chain.from_iterable(repeats.iter_outside_spans(words, spans_to_remove))
            )
        )
    return arrays.to_struct_array(n_words=word_counts, kept=kept_texts)
