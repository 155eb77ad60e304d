"""Remove near-duplicate lines with an exact set-similarity join.

When the words of every line are sorted in one global order, rarest first, two similar lines must
share a word in their prefixes. Lines are joined only on prefix words, subject to length and
positional filters (Xiao et al., 2008). A bitmap filter bounds the symmetric difference of two word
sets (Sandes et al., 2020), which leaves few candidate pairs to verify against the actual words.

One earlier match is enough to remove a line, so duplicate clusters are never expanded to all pairs.
Lines with identical word sets are deduplicated first. Each line is then compared with a few likely
predecessors, which resolves near-duplicate clusters. Only unmatched lines probe the full index.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import (
    DOCUMENT_KEY,
    prevent_inlining,
    store,
    unpack_row,
    pack_documents,
)
from tripmart.llm.hashed_table import HashedTable
from tripmart.llm.line_signatures import (
    LEVELS_PER_DOUBLING,
    EPSILON,
    WORD_BITS,
    encode_line_position,
    line_signatures,
    prefix_length,
    split_normalized_lines,
)
from tripmart.operators.frames import prefix_columns, union_with_label, union_all
from tripmart.storage.scratch import release

# Every task emits the counters it used, so the counter count must not also grow with the corpus.
COUNTER_BITS = 18
NUM_NEIGHBOURS = 2
# A blocking key proposed by this many lines is also preferred by other lines containing that word.
LARGE_GROUP_LINES = 16
# Lines with the same blocking key are salted into window partitions of about this size.
NEIGHBOURHOOD_LINES = 65_536

_LINE_KEY = ["doc", "place"]
_SKETCH_COLUMNS = ["size", "bits", "half_bits"]
# Hashes are high-cardinality and incompressible, so skip dictionary encoding and use a cheap codec.
_HASH_WRITE_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "false"}


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    counter_bits: int | None = None,
    passes: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and words on ASCII whitespace. A line is earlier if it is in a
    document with a smaller id or comes first in the same document, even if it is itself removed.
    Every input row is returned, with ``n_lines``, ``n_removed``, ``removed_lines`` (zero-based line
    numbers) and ``kept_text``.

    Word frequencies are estimated over the whole corpus with ``2 ** counter_bits`` counters, sent
    to every task as a table of at most 4 MB. The join is split into ``passes`` passes, only one of
    which is on disk at a time. Neither setting affects the result.

    Blank lines are kept. A null text has no lines and stays null, and null ids sort last. Rows with
    the same id and text are treated as one document and get identical results; different texts with
    the same id are ordered by checksum. Long lines are compared without truncation.
    """
    if not 0 < threshold <= 1 or passes < 1:
        raise ValueError(
            "threshold must lie above 0 and at most at 1, and passes at least at 1"
        )
    packed = pack_documents(docs, id_column, text_column)
    texts = packed.select(*DOCUMENT_KEY, "text")
    lines = line_signatures(texts, threshold, counter_bits or COUNTER_BITS)
    deduped = store(
        _with_rare_word_count(_deduplicate_lines(lines)), **_HASH_WRITE_OPTIONS
    )
    neighbour_matches = _verify_pairs(
        _neighbour_pairs(_with_blocking_key(deduped), threshold), texts, threshold
    )

    # Prefilter by key hash to keep most unmatched lines out of the shuffle.
    key_hash = F.xxhash64(*_LINE_KEY)
    maybe_matched = (
        HashedTable.marking(neighbour_matches.select(key_hash.alias("hash")))[key_hash]
        == 1
    )
    flags = neighbour_matches.withColumn("settled", F.lit(True))
    flagged = store(
        deduped.filter(maybe_matched).join(flags, _LINE_KEY, "left"),
        **_HASH_WRITE_OPTIONS,
    )
    index = union_all([deduped.filter(~maybe_matched), flagged]).fillna(
        False, "settled"
    )
    release(neighbour_matches)

    pairs = [
        store(_prefix_pairs(index, threshold, pass_index, passes))
        for pass_index in range(passes)
    ]
    prefix_matches = _verify_pairs(
        _order_pairs(union_all(pairs)).distinct(), texts, threshold
    )
    unmatched = store(
        _unmatched_by_document(index.filter(~F.col("settled")), prefix_matches)
    )
    release(deduped, flagged, *pairs, prefix_matches)
    # Avoid a broadcast join: Spark estimates from the on-disk size, and these arrays are far larger
    # in memory.
    joined = packed.drop("text").join(unmatched.hint("merge"), DOCUMENT_KEY, "left")
    return _filter_lines(joined, F.col("row")[text_column])


def _with_rare_word_count(lines: DataFrame) -> DataFrame:
    """Add ``oddities``, the number of words much rarer than the last word of the prefix.

    Such words are typical of edits to a frequently duplicated line.
    """
    level = F.shiftright(F.element_at("prefix", -1), WORD_BITS) - LEVELS_PER_DOUBLING
    cutoff = F.shiftleft(level, WORD_BITS)
    rare_word_count = (
        F.array_position(F.sort_array(F.concat("prefix", F.array(cutoff))), cutoff) - 1
    )
    return lines.withColumn("oddities", rare_word_count.cast("int"))


def _with_blocking_key(lines: DataFrame) -> DataFrame:
    """Add a blocking key, ``word``, that near duplicates among these distinct lines tend to share.

    Each line proposes the first prefix word after its rare words, then picks whichever of its
    remaining prefix words has the largest group of proposals.
    """
    proposed_key = F.shiftleft(
        F.get("prefix", F.col("oddities")), 64 - WORD_BITS
    ).alias("hash")
    log_group_size = F.floor(F.log2(1 + F.count("*") / LARGE_GROUP_LINES))
    # With one slot for every few lines, hash collisions alone do not produce a large group.
    group_sizes = HashedTable(
        lines.select(proposed_key), log_group_size, (lines.count() // 2).bit_length()
    )

    common_words = F.slice("prefix", F.col("oddities") + 1, F.size("prefix"))
    passthrough_columns = lines.drop("prefix").columns
    best_key = F.min(F.col("word") - F.shiftleft("crowd", WORD_BITS + 8))
    # Explode the words so that lookups run in generated code. Outside a large group, only the first
    # word is eligible.
    return (
        lines.select(
            *passthrough_columns, F.posexplode(common_words).alias("at", "word")
        )
        .withColumn("crowd", group_sizes[F.shiftleft("word", 64 - WORD_BITS)])
        .filter((F.col("crowd") > 0) | (F.col("at") == 0))
        .groupBy(*passthrough_columns)
        .agg(F.pmod(best_key, F.lit(1 << WORD_BITS + 8)).alias("word"))
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the earliest line for each word set, with its occurrence count in ``copies``."""
    grouped = lines.groupBy("line_hash", *_SKETCH_COLUMNS, "prefix")
    deduped = grouped.agg(
        F.min(_line_key_struct()).alias("first"), F.count("*").alias("copies")
    )
    return deduped.select("*", "first.*").drop("first")


def _line_key_struct(prefix: str = "") -> Column:
    return F.struct(*(F.col(prefix + name).alias(name) for name in _LINE_KEY))


def _min_overlap(threshold: float, total_size: Column | None = None) -> Column:
    """Return the word overlap two lines need, by default from ``size`` and ``other_size``."""
    total_size = (
        F.col("size") + F.col("other_size") if total_size is None else total_size
    )
    return total_size * (threshold / (1 + threshold)) - EPSILON


def _passes_sketch_filters(threshold: float) -> Column:
    """Check whether a line and its ``other_`` candidate pass the length and bitmap filters."""
    size = F.col("size")
    other_size = F.col("other_size")
    bits_xor, half_bits_xor = (
        F.col(name).bitwiseXOR(F.col(f"other_{name}")) for name in _SKETCH_COLUMNS[1:]
    )
    half_bits_xor = F.coalesce(half_bits_xor, F.lit(0))
    hamming_distance = F.bit_count(half_bits_xor) + F.bit_count(
        bits_xor.bitwiseXOR(half_bits_xor)
    )
    passes_length_filter = (
        F.least(size, other_size) >= F.greatest(size, other_size) * threshold - EPSILON
    )
    max_distance = size + other_size - 2 * _min_overlap(threshold)
    # The last check implies the first, but the first is much cheaper and rejects nearly every pair.
    return (
        (F.bit_count(bits_xor) <= max_distance)
        & passes_length_filter
        & (hamming_distance <= max_distance)
    )


def _neighbour_pairs(lines: DataFrame, threshold: float) -> DataFrame:
    """Pair each line with earlier candidates that have the same blocking key.

    The candidates are its nearest predecessors and the most representative earlier line, scored as
    occurrence count minus rare word count.
    """
    word_frequency = F.pow(2.0, F.shiftright("word", WORD_BITS) / LEVELS_PER_DOUBLING)
    salt = F.pmod("line_hash", F.ceil(word_frequency / NEIGHBOURHOOD_LINES))
    window = Window.partitionBy("word", "salt").orderBy(*_LINE_KEY)
    other = F.struct(
        *(F.col(name).alias(f"other_{name}") for name in _LINE_KEY + _SKETCH_COLUMNS)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    representative = F.max_by(other, F.col("copies") - F.col("oddities")).over(
        preceding_window
    )
    candidates = F.array(
        representative,
        *(F.lag(other, 1 + offset).over(window) for offset in range(NUM_NEIGHBOURS)),
    )
    return (
        lines.withColumn("salt", salt)
        .select(*_LINE_KEY, *_SKETCH_COLUMNS, candidates.alias("others"))
        .select(*_LINE_KEY, *_SKETCH_COLUMNS, F.inline("others"))
        .filter(_passes_sketch_filters(threshold))
        .select(
            _line_key_struct().alias("later"),
            _line_key_struct("other_").alias("earlier"),
        )
        .distinct()
    )


def _prefix_pairs(
    index: DataFrame, threshold: float, pass_index: int, num_passes: int
) -> DataFrame:
    """Return one pass's candidate pairs that satisfy all filters and have an unmatched later line.

    Each pass covers one partition of the words. Between two unmatched lines, the longer probes and
    the shorter is indexed under a shorter prefix. An already matched (``settled``) line does not
    probe, so it is indexed under its full prefix.
    """
    postings = (
        index.select(
            *_LINE_KEY,
            *_SKETCH_COLUMNS,
            "settled",
            F.posexplode("prefix").alias("at", "word"),
        )
        .filter(F.col("word") % num_passes == pass_index)
        .withColumn("rest", F.col("size") - F.col("at"))
    )
    in_short_prefix = F.col("at") < prefix_length(
        F.col("size"), 2 * threshold / (1 + threshold)
    )
    indexed = postings.filter(F.col("settled") | in_short_prefix).drop("at")
    probes = postings.filter(~F.col("settled")).drop("at", "settled")

    passes_positional_filter = F.least("rest", "other_rest") >= _min_overlap(threshold)
    is_ordered = F.when(F.col("other_settled"), _other_precedes(*_LINE_KEY)).otherwise(
        _other_precedes("size", *_LINE_KEY)
    )
    return (
        prefix_columns(indexed, "other", keep=["word"])
        .join(probes, "word")
        .filter(
            _passes_sketch_filters(threshold) & passes_positional_filter & is_ordered
        )
        .select(*_LINE_KEY, *(f"other_{name}" for name in _LINE_KEY))
    )


def _other_precedes(name: str, *tie_breakers: str) -> Column:
    """Compare lexicographically, column by column, to avoid building two structs per pair."""
    current = F.col(name)
    other = F.col(f"other_{name}")
    if not tie_breakers:
        return other < current
    return (other < current) | ((other == current) & _other_precedes(*tie_breakers))


def _order_pairs(pairs: DataFrame) -> DataFrame:
    """Order the two line keys of each pair into ``later`` and ``earlier`` columns."""
    keys = _line_key_struct(), _line_key_struct("other_")
    return pairs.select(
        F.greatest(*keys).alias("later"), F.least(*keys).alias("earlier")
    )


def _decode_line_position(lines: DataFrame) -> DataFrame:
    """Decode ``place`` into the document ``checksum`` and the line ``number``."""
    checksum = F.shiftright("place", 32).cast("int")
    line_number = F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")
    return lines.withColumns({"checksum": checksum, "number": line_number})


def _group_by_document(lines: DataFrame) -> DataFrame:
    return (
        _decode_line_position(lines)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("number").alias("numbers"))
    )


def _unmatched_by_document(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Collect, per document, the ``numbers`` of the ``lines`` that are not in ``matched``."""
    combined = _decode_line_position(
        union_with_label("matched", {False: lines.select(*_LINE_KEY), True: matched})
    ).drop("place")
    line_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % 64)
    matched_mask = F.bit_or(F.when(F.col("matched"), line_bit).otherwise(0))
    unmatched_mask = F.bit_or(line_bit).bitwiseAND(F.bitwise_not(matched_mask))
    line_numbers = F.filter(
        F.sequence("low", "high"),
        lambda line_number: F.getbit("flags", line_number % 64) > 0,
    )
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    # Aggregate them into 64-bit masks, since collecting a row costs far more than setting a bit.
    return (
        combined.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, F.shiftright("number", 6))
        .agg(
            unmatched_mask.alias("flags"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.flatten(F.collect_list(line_numbers)).alias("numbers"))
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Return the later line's key for each pair whose exact similarity meets the threshold."""
    pairs = store(pairs)
    line_keys = pairs.select(F.inline(F.array("later", "earlier")))
    # Prefilter by hash to keep most documents without a candidate line out of the shuffle.
    doc_hash = F.xxhash64("doc")
    doc_filter = HashedTable.marking(line_keys.select(doc_hash.alias("hash")))

    def extract_line(line_number: Column) -> Column:
        key = F.struct("doc", encode_line_position(line_number).alias("place"))
        return F.struct(key.alias("key"), F.get("lines", line_number).alias("line"))

    line_texts = store(
        texts.filter(doc_filter[doc_hash] == 1)
        .join(_group_by_document(line_keys), DOCUMENT_KEY)
        .select(
            *DOCUMENT_KEY,
            "numbers",
            prevent_inlining(split_normalized_lines()).alias("lines"),
        )
        .select(F.inline(F.transform("numbers", extract_line)))
        .distinct()
    )
    empty_token = F.array(F.lit(""))
    word_sets = F.array(
        *(
            F.array_except(F.split(name, " "), empty_token)
            for name in ("line", "other_line")
        )
    )
    left_words = F.col("both")[0]
    right_words = F.col("both")[1]
    total_size = F.size(left_words) + F.size(right_words)
    is_similar = F.size(F.array_intersect(left_words, right_words)) >= _min_overlap(
        threshold, total_size
    )
    matched = store(
        pairs.join(line_texts.toDF("later", "line"), "later")
        .join(line_texts.toDF("earlier", "other_line"), "earlier")
        .select("later", prevent_inlining(word_sets).alias("both"))
        .filter(is_similar)
        .select("later.*")
        .distinct()
    )
    release(pairs, line_texts)
    return matched


def _filter_lines(docs: DataFrame, text: Column) -> DataFrame:
    """Keep blank lines and the lines listed in ``numbers``."""
    empty_array = F.array().cast("array<int>")
    all_numbers = F.sequence(F.lit(0), F.array_size("lines") - 1)
    unlisted_numbers = F.array_except(all_numbers, F.coalesce("numbers", empty_array))
    removed_numbers = F.filter(
        unlisted_numbers, lambda line_number: F.get("lines", line_number).rlike(r"\S")
    )
    split_docs = docs.select("row", "numbers", F.split(text, "\n").alias("lines"))
    split_docs = split_docs.withColumn(
        "removed_lines", F.coalesce(removed_numbers, empty_array)
    )
    kept_numbers = F.array_except(all_numbers, "removed_lines")
    output_columns = {
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        "n_removed": F.size("removed_lines").cast("long"),
        "removed_lines": F.col("removed_lines"),
        "kept_text": F.array_join(
            F.transform(kept_numbers, lambda line_number: F.get("lines", line_number)),
            "\n",
        ),
    }
    return unpack_row(split_docs.withColumns(output_columns), list(output_columns))
