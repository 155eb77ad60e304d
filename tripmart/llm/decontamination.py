"""Find and remove benchmark text in training documents.

The benchmark is compiled into a suffix automaton that scans each document in its own partition, so
the corpus is never shuffled. A benchmark too large for one automaton is partitioned, with one pass
over the corpus per benchmark partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripmart.llm.arrays import find_true_runs
from tripmart.llm.automaton import SuffixAutomaton
from tripmart.llm.frames import nondeterministic_arrow_udf, store, unpack_row, pack_row
from tripmart.llm.repeats import SPAN_LIST_TYPE, remove_spans
from tripmart.llm.text import PUNCTUATION_TRANSLATION, Words, batch_texts
from tripmart.storage.scratch import release

# Bytes of benchmark text per automaton. The automaton needs on the order of 100x as much memory.
BENCHMARK_PARTITION_BYTES = 1 << 20

_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int32(),
        "leaked_spans": SPAN_LIST_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    part_bytes: int = BENCHMARK_PARTITION_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Flag the word spans in each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is ``window`` consecutive words of an item,
    or the whole of a shorter item. Every row is returned with ``n_words``, ``n_hit``,
    ``longest_match`` (the longest word sequence shared with an item), ``leaked_spans``
    (half-open, zero-based word offsets) and ``item_ids`` (distinct, sorted as strings).

    Null and empty texts have no words in either input. Items that share an id count as one, and an
    item with a null id is matched but not listed. Each row is scanned independently and in full,
    regardless of length.
    """
    scanned_df = _scan_documents(docs, benchmark, window, part_bytes, text_column)
    return unpack_row(
        scanned_df, ["n_words", "n_hit", "longest_match", "leaked_spans", "item_ids"]
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    max_coverage: float = 0.5,
    part_bytes: int = BENCHMARK_PARTITION_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span flagged by ``find_contamination`` with a line break.

    A document whose fraction of matched words exceeds ``max_coverage`` is dropped instead, so 0
    drops all contaminated documents. Clean rows, including null texts, are returned unchanged.
    """
    retained_df = _scan_documents(
        docs, benchmark, window, part_bytes, text_column
    ).filter(F.col("n_hit") <= F.col("n_words") * max_coverage)
    if max_coverage <= 0:
        return unpack_row(retained_df, [])
    contaminated_text = F.when(
        F.col("n_hit") > 0, F.col("row")[text_column].cast("binary")
    )
    cleaned_text = F.arrow_udf(_remove_contaminated_spans, "binary")(
        contaminated_text, "leaked_spans"
    ).cast("string")
    text = F.coalesce(cleaned_text, F.col("row")[text_column])
    return unpack_row(
        retained_df.withColumn("row", F.col("row").withField(f"`{text_column}`", text)),
        [],
    )


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    part_bytes: int,
    text_column: str,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    items = store(items.distinct())
    num_partitions = max(
        1, ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / part_bytes)
    )

    result_type = from_arrow_type(_MATCHES_TYPE)
    scanned_df = previous_df = pack_row(docs, found=F.lit(None).cast(result_type))
    for partition_id in range(num_partitions):
        if partition_id:
            scanned_df = store(scanned_df)
            release(previous_df)
            previous_df = scanned_df
        partition_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition_id
        )
        match_udf = nondeterministic_arrow_udf(
            _BenchmarkMatcher(partition_items.toArrow(), window).udf(), result_type
        )
        text = F.col("row")[text_column].cast("binary")
        scanned_df = scanned_df.select("row", match_udf(text, "found").alias("found"))
    release(items)

    zero = F.lit(0).cast("long")
    hit_count = F.aggregate(
        "leaked_spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return scanned_df.select("row", "found.*").withColumn("n_hit", hit_count)


@dataclass
class _Matches:
    n_words: int = 0
    longest_match: int = 0
    leaked_spans: list[dict] = field(default_factory=list)
    item_ids: list[str] = field(default_factory=list)


class _BenchmarkMatcher:
    """Matches texts against one benchmark partition."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
        encoded = words.array().dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._pairs = pa.array(np.unique(word_ids[:-1] << 32 | word_ids[1:]))
        self._whole_items = word_ids[words.bounds[:-1][np.diff(words.bounds) == 1]]
        bounds = words.bounds.tolist()
        self._automaton = SuffixAutomaton(
            [word_ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])],
            window,
        )

    def udf(self):
        """Return a function that merges this partition's matches with those of earlier ones."""

        def add_matches(texts: pa.Array, previous_matches: pa.Array) -> pa.Array:
            results = [
                _Matches(**(record or {})) for record in previous_matches.to_pylist()
            ]
            offset = 0
            for batch in batch_texts(texts):
                self._search(batch, results[offset : offset + len(batch)])
                offset += len(batch)
            return pa.array(map(vars, results), _MATCHES_TYPE, size=len(results))

        return add_matches

    def _search(self, texts: pa.Array, results: list[_Matches]) -> None:
        words = Words.of(texts, PUNCTUATION_TRANSLATION)
        word_ids = pc.index_in(words.array(), self._vocabulary).fill_null(-1).to_numpy()
        bounds = words.bounds.tolist()
        windows_by_text: list[set] = [set() for _ in results]

        for text_index, start, end in self._stretches(word_ids, words.bounds):
            matches, seen, offset = (
                results[text_index],
                windows_by_text[text_index],
                start - bounds[text_index],
            )
            for state, length in self._automaton.follow(word_ids[start:end].tolist()):
                offset += 1
                if length > matches.longest_match:
                    matches.longest_match = length
                for window in self._automaton.windows_ending(state, length):
                    seen.add(window)
                    matches.leaked_spans.append(
                        {"start": offset - window[1], "end": offset}
                    )

        for matches, seen, start, end in zip(
            results, windows_by_text, bounds, bounds[1:]
        ):
            matches.n_words = end - start
            matches.longest_match = matches.longest_match or int(
                (word_ids[start:end] >= 0).any()
            )
            if seen:
                ids = {
                    self._ids[item]
                    for key in seen
                    for item in self._automaton.items_with[key]
                }
                matches.item_ids = sorted(ids.union(matches.item_ids) - {None})
                matches.leaked_spans, _ = remove_spans(b"", matches.leaked_spans)

    def _stretches(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return ``(text index, start, end)`` for each candidate span to scan with the automaton.

        A match cannot cross a bigram that occurs in no item, which prunes most of a clean text. A
        word between two such bigrams is a candidate only if it is a single-word item.
        """
        bigram_starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        bigram_keys = (
            word_ids[bigram_starts].astype(np.int64) << 32 | word_ids[bigram_starts + 1]
        )
        ends_known_bigram = np.zeros(len(word_ids) + 1, bool)
        ends_known_bigram[bigram_starts + 1] = pc.is_in(
            bigram_keys, self._pairs
        ).to_numpy(zero_copy_only=False)
        ends_known_bigram[bounds] = False

        starts, ends = find_true_runs(ends_known_bigram)
        unigram_starts = np.flatnonzero(np.isin(word_ids, self._whole_items))
        starts = np.concatenate([starts - 1, unigram_starts])
        ends = np.concatenate([ends, unigram_starts + 1])
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())


def _remove_contaminated_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = []
    spans_iter = iter(spans.to_pylist())
    for batch in batch_texts(texts):
        words = Words.of(batch, PUNCTUATION_TRANSLATION)
        for text, word_offset, byte_offset in zip(
            batch.to_pylist(), words.bounds, words.text_starts
        ):
            byte_spans = [
                {
                    "start": words.starts[word_offset + span["start"]] - byte_offset,
                    "end": words.ends[word_offset + span["end"] - 1] - byte_offset,
                }
                for span in next(spans_iter)
            ]
            cleaned_texts.append(text and b"\n".join(remove_spans(text, byte_spans)[1]))
    return pa.array(cleaned_texts, pa.binary())
