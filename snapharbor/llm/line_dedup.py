"""Remove exact and near-duplicate lines from a corpus using only DataFrame functions.

Each line is normalised to its lowercase alphanumeric tokens. Candidates are found by prefix filtering: one word edit
changes at most four word 4-grams, so under a global 4-gram order, two lines ``k`` edits apart share one of their first
``4k + 1`` (Chaudhuri, Ganti and Kaushik, 2006). Lines are joined on those 4-grams, rarest first, and verified by
word-level edit similarity. Hot buckets caused by a common passage are re-bucketed on the words rarest within them.
"""

from functools import partial, reduce
from itertools import pairwise
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log2,
    lpad,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from snapharbor.llm.corpus import (
    DOC_KEY,
    keyed,
    keyed_rows,
    let,
    store,
    stored_briefly,
    text,
    total,
)
from snapharbor.llm.linking import (
    MAX_NODE_RANK,
    PAIR_COLUMNS,
    PairMatcher,
    BucketSplitter,
    find_cluster_roots,
    generate_node_id,
)
from snapharbor.operators.keyed import find_hot_keys, skew_join
from snapharbor.session import temporary_settings

_NGRAM_WORDS = 4

# Weights for the two halves of an n-gram. They differ so word order matters, but only slightly so no word dominates.
_PAIR_FACTORS, _GRAM_FACTORS = (60, 61), (63, 67)

# Number of hash bits in a word code. The higher bits hold the word's log frequency.
_HASH_BITS = 40

# Document sample size and number of counters for estimating word frequency. These affect performance, never results.
_COUNTED_DOCUMENTS = 5_000
_WORD_COUNTERS = 1 << 14

# Large sets of join keys are shuffled in multiple passes to limit local disk usage.
_KEYS_PER_PASS, _MAX_PASSES = 3_000_000, 10

# Each task's join keys must fit in memory.
_KEYS_PER_TASK = 500_000

# A sketch only distinguishes lines if it has more bits than they have words, so fine sketches scale with line length.
_FINE_BITS_PER_WORD, _MIN_FINE_BITS = 4, 512

# Up to this many words, computing the edit distance of two lines is cheaper than tokenizing them again.
_SHORT_LINE_WORDS = 500

# Matches words separated only by spaces. The redundant ASCII class is a fast path ahead of the full Unicode class.
_PHRASE_PATTERN = r"[\p{L}\p{M}\p{N}]" f"[{ascii_lowercase} ]*" r"[\p{L}\p{M}\p{N} ]*"

_LINE_KEY = ["digest", "check"]
_SKETCH_COLUMNS = [f"sketch{block}" for block in range(4)]
_SUMMARY_COLUMNS = ["n_words", *_SKETCH_COLUMNS]
_OCCURRENCE_KEY = [*DOC_KEY, "line_no"]
_BUCKET_SHARD_COLUMNS = [f"buckets{shard}" for shard in range(_MAX_PASSES)]


def deduplicate_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Keep the first occurrence in each connected component of similar lines, ordered by ``doc_id`` and line number.

    Two lines match if ``1 - word edit distance / longer line's word count`` is at least ``min_similarity``. There are
    no false negatives.

    Returns the input columns with ``text`` rewritten. Lines without a letter or digit are kept, so null and empty texts
    are unchanged. A document is dropped if all its other lines are removed. A null ID sorts as 0, and a text hash
    breaks ties between equal IDs. Rows with the same ID and text count as one document and are rewritten identically.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    with stored_briefly(
        _shard_buckets(_aggregate_lines(hash_lines(docs, min_similarity)))
    ) as aggregated:
        occurrences = store(
            aggregated.filter("is_occurrence").select("place.*", *_LINE_KEY)
        )
        distinct_lines = aggregated.filter("NOT is_occurrence").drop("is_occurrence")
        members = _find_bucket_members(distinct_lines, min_similarity)
        bucketed_lines = store(
            distinct_lines.drop(*_BUCKET_SHARD_COLUMNS).join(
                members.select("node").distinct(), "node", "left_semi"
            )
        )
        exact_duplicates = store(
            distinct_lines.filter("copies > 1").select(*_LINE_KEY, "node")
        )
        words_per_pass = max(total(distinct_lines, "n_words") // 2, _KEYS_PER_PASS)

    line_texts = _with_line_text(
        docs, bucketed_lines.select("place", "node", "n_words")
    ).drop("place")
    with stored_briefly(_with_encoded_words(line_texts)) as candidates:
        summaries = bucketed_lines.select(
            "node", struct(*_SUMMARY_COLUMNS).alias("outline")
        )
        verify = partial(
            _verify,
            candidates,
            store(_build_fine_sketches(candidates)),
            min_similarity,
            words_per_pass,
        )
        splitter = BucketSplitter(
            partial(_bucket_by_rare_words, candidates, min_similarity),
            lambda summary: summary.n_words,
        )
        roots = find_cluster_roots(
            members,
            PairMatcher(summaries, partial(_may_match, min_similarity), verify),
            splitter,
        )

    possible_duplicates = exact_duplicates.union(
        bucketed_lines.filter("copies = 1").select(*_LINE_KEY, "node")
    )
    clusters = possible_duplicates.join(roots, "node", "left").select(
        *_LINE_KEY, coalesce("root", "node").alias("root")
    )
    return _remove_lines(docs, store(_find_duplicate_lines(occurrences, clusters)))


def hash_lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return each line's document key, ``line_no``, ``digest``, ``check``, ``n_words``, sketch and ``buckets``.

    Lines without words are skipped. Lines that reach ``min_similarity`` share at least one bucket. Each word flips one
    bit of the sketch, which is stored in four 64-bit columns. A bucket is a 32-bit hash of an n-gram; a hash collision
    only adds a comparison.
    """
    # Fall back to shorter n-grams when the allowed edits could change all of the longer ones.
    ngram_size = max(
        size for size in range(1, _NGRAM_WORDS + 1) if size * (1 - min_similarity) <= 1
    )
    frequency_bits = [
        log_frequency << _HASH_BITS for log_frequency in _commonness(docs)
    ]
    frequency_lookup = _long_array_literal(frequency_bits)
    padding = array_repeat(lit(max(frequency_bits)).cast("long"), ngram_size - 1)
    bit_masks = _long_array_literal([*(1 << bit for bit in range(63)), -(1 << 63)])

    # Spark evaluates lambdas in slow interpreted mode, so keep the per-word lambdas few and small.
    def encode_word(word_hash: Column) -> Column:
        return frequency_lookup[word_hash.bitwiseAND(_WORD_COUNTERS - 1)].bitwiseOR(
            shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        )

    def build_sketch(hashes: Column) -> Column:
        return aggregate(
            hashes,
            lit(0).cast("long"),
            lambda acc, word_hash: acc.bitwiseXOR(bit_masks[word_hash.bitwiseAND(63)]),
        )

    # The document key hashes the full text, so compute it before exploding the text into lines.
    lines = keyed(docs, "text").select(
        *DOC_KEY, posexplode_outer(split(text(), "\n")).alias("line_no", "line")
    )
    encoded = (
        lines.filter(col("line").rlike(r"[\p{L}\p{M}\p{N}]"))
        .select(
            *_OCCURRENCE_KEY,
            transform(_split_words(col("line")), lambda word: xxhash64(word)).alias(
                "hashes"
            ),
        )
        .withColumns({"n_words": F.size("hashes"), "digest": xxhash64("hashes")})
        .withColumn(
            "grams",
            sort_array(
                _hash_ngrams(
                    concat(padding, transform("hashes", encode_word), padding),
                    ngram_size,
                )
            ),
        )
    )
    rarest_ngrams = F.slice(
        "grams", 1, _max_missing_ngrams(col("n_words"), ngram_size, min_similarity) + 1
    )
    buckets = array_distinct(
        transform(rarest_ngrams, lambda ngram: F.hash(ngram))
    ).alias("buckets")
    sketch_blocks = (build_sketch(col(name)).alias(name) for name in _SKETCH_COLUMNS)
    hashed = _split_by_hash_range(encoded, "hashes", 64, _SKETCH_COLUMNS).select(
        *_OCCURRENCE_KEY, "digest", "n_words", *sketch_blocks, buckets
    )
    return hashed.withColumn("check", F.hash(*_SUMMARY_COLUMNS))


def _long_array_literal(values: list[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _hash_ngrams(codes: Column, ngram_size: int) -> Column:
    """Hash each window of ``ngram_size`` word ``codes`` as a weighted sum. 3-grams and 4-grams combine two bigrams."""

    def weighted_sum(weights: tuple[int, int], offset: int, values: Column) -> Column:
        slices = (
            F.slice(values, start, F.size(values) - offset) for start in (1, 1 + offset)
        )
        # Coalesce makes the elements non-nullable, which makes the array much faster to sort.
        return zip_with(
            *slices,
            lambda one, other: coalesce(one * weights[0] + other * weights[1], lit(0)),
        )

    if ngram_size > 1:
        codes = let(codes, partial(weighted_sum, _PAIR_FACTORS, 1))
    if ngram_size > 2:
        codes = let(codes, partial(weighted_sum, _GRAM_FACTORS, ngram_size - 2))
    return codes


def _split_by_hash_range(
    df: DataFrame, hash_col: str, n_bits: int, names: list[str]
) -> DataFrame:
    """Replace the signed hash array ``hash_col`` with one array column per name, each covering an equal hash range.

    The range boundaries are sorted into the array as sentinels, and the array is sliced at their positions.
    """
    bounds = [
        (i << n_bits) // len(names) - (1 << n_bits - 1) for i in range(1, len(names))
    ]
    with_bounds = df.withColumn(hash_col, sort_array(concat(hash_col, lit(bounds))))
    with_split_points = with_bounds.withColumn(
        "cuts",
        array(*(array_position(hash_col, bound).cast("int") for bound in bounds)),
    )
    split_points = [
        lit(0),
        *(col("cuts")[i] for i in range(len(bounds))),
        F.size(hash_col) + 1,
    ]
    slices = (
        F.slice(hash_col, lower + 1, upper - lower - 1)
        for lower, upper in pairwise(split_points)
    )
    return with_split_points.withColumns(dict(zip(names, slices, strict=True))).drop(
        hash_col, "cuts"
    )


def _aggregate_lines(hashed_lines: DataFrame) -> DataFrame:
    """Return one row per distinct line, with ``node``, ``copies`` and an arbitrary ``place``, plus one per occurrence.

    A single aggregation produces both, so lines are hashed only once and buckets are stored only for distinct lines.
    Rows flagged ``is_occurrence`` have null summary and bucket columns.
    """
    is_occurrence = col("is_occurrence")
    payload_columns = [*_SUMMARY_COLUMNS, "buckets"]
    exploded = hashed_lines.withColumn(
        "is_occurrence", explode(lit([False, True]))
    ).withColumn("place", struct(*_OCCURRENCE_KEY))
    masked = exploded.withColumns(
        {name: when(~is_occurrence, col(name)) for name in payload_columns}
    )
    grouped = masked.groupBy(
        *_LINE_KEY,
        "is_occurrence",
        when(is_occurrence, col("place")).alias("own_place"),
    )
    aggregated = grouped.agg(
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ["place", *payload_columns]),
    )
    node_id = generate_node_id(MAX_NODE_RANK - least("copies", lit(MAX_NODE_RANK)))
    return aggregated.drop("own_place").withColumn(
        "node", when(~is_occurrence, node_id)
    )


def _shard_buckets(lines: DataFrame) -> DataFrame:
    """Count ``buckets`` as ``n_keys`` and shard them across columns, so each pass reads only the shards it needs."""
    return _split_by_hash_range(
        lines.withColumn("n_keys", F.size("buckets")),
        "buckets",
        32,
        _BUCKET_SHARD_COLUMNS,
    )


def _max_missing_ngrams(
    n_words: Column, ngram_size: int, min_similarity: float
) -> Column:
    """Return the maximum number of a line's n-grams that can be missing from a similar line.

    A longer line is allowed more edits, but each extra word is an insertion, which changes one fewer n-gram. Each
    further edit requires at least ``ngram_size`` more words, so only the first can raise the maximum.
    """
    max_edits = _allowed_edits(min_similarity, n_words)
    longer_line_bounds = (
        ngram_size * _allowed_edits(min_similarity, n_words + n_extra) - n_extra
        for n_extra in range(1, ngram_size + 1)
    )
    return greatest(ngram_size * max_edits, *longer_line_bounds)


def _commonness(docs: DataFrame) -> list[int]:
    """Return the log frequency of each hashed word counter, estimated from a sample of documents."""
    sampled_docs = docs.select("text").sample(
        min(1.0, _COUNTED_DOCUMENTS / max(docs.count(), 1)), seed=0
    )
    words = sampled_docs.select(
        explode_outer(_split_words(text())).alias("word")
    ).dropna()
    counts = dict(
        words.groupBy(xxhash64("word").bitwiseAND(_WORD_COUNTERS - 1)).count().collect()
    )
    return [counts.get(counter, 0).bit_length() for counter in range(_WORD_COUNTERS)]


def _split_words(line: Column) -> Column:
    """Tokenize into lowercase alphanumeric words. Matching costs more than splitting, so match whole phrases first."""
    phrases = regexp_extract_all(F.lower(line), lit(_PHRASE_PATTERN), 0)
    return array_remove(split(concat_ws(" ", phrases), " "), "")


def _find_bucket_members(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``node`` and ``bucket`` for the distinct ``lines`` that may match another line in that bucket.

    Lines in hot buckets skip the shuffle and are all kept, for ``find_cluster_roots`` to split.
    """
    n_keys = total(lines, "n_keys")
    shards_per_pass = max(
        len(_BUCKET_SHARD_COLUMNS) // (n_keys // _KEYS_PER_PASS + 1), 1
    )
    passes = [
        _BUCKET_SHARD_COLUMNS[start : start + shards_per_pass]
        for start in range(0, len(_BUCKET_SHARD_COLUMNS), shards_per_pass)
    ]
    default_partitions = int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        n_keys * shards_per_pass // len(_BUCKET_SHARD_COLUMNS) // _KEYS_PER_TASK,
        default_partitions,
    )

    def explode_buckets(df: DataFrame, shards: list[str]) -> DataFrame:
        return df.select(
            explode(concat(*shards)).alias("bucket"), "node", *_SUMMARY_COLUMNS
        )

    is_hot = find_hot_keys(
        explode_buckets(lines.sample(1 / len(passes), seed=0), _BUCKET_SHARD_COLUMNS),
        ["bucket"],
    )
    is_not_hot = lit(True) if is_hot is None else ~is_hot
    member_dfs = [
        _with_company(explode_buckets(lines, shards).filter(is_not_hot), min_similarity)
        for shards in passes
    ]
    if is_hot is not None:
        member_dfs.append(
            explode_buckets(lines, _BUCKET_SHARD_COLUMNS)
            .filter(is_hot)
            .select("bucket", "node")
        )
    with temporary_settings(
        lines.sparkSession, {"spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        return reduce(DataFrame.union, map(store, member_dfs)).withColumns(
            {"probes": lit(True), "listed": lit(True)}
        )


def _with_company(members: DataFrame, min_similarity: float) -> DataFrame:
    """Keep members that may match another member of their bucket. The semi join stops at the first candidate."""
    # With non-nullable columns, Spark adds no null filter to either side, so both reuse the same shuffle files.
    members = members.select(
        *(coalesce(name, lit(0)).alias(name) for name in members.columns)
    )
    other_members = members.toDF(*(f"other_{name}" for name in members.columns))
    other_summary = struct(
        *(col(f"other_{name}").alias(name) for name in _SUMMARY_COLUMNS)
    )
    shares_bucket = expr("bucket = other_bucket AND node != other_node")
    is_candidate = shares_bucket & _may_match(
        min_similarity, struct(*_SUMMARY_COLUMNS), other_summary
    )
    return members.join(
        other_members.hint("shuffle_hash"), is_candidate, "left_semi"
    ).select("bucket", "node")


def _bucket_by_rare_words(
    lines: DataFrame, min_similarity: float, crowds: DataFrame
) -> DataFrame:
    """Assign each line one ``bucket`` per word, using its rarest words within its hot bucket group (``crowd``).

    An edit changes four 4-grams but only one word, so lines ``k`` edits apart share one of their first ``k + 1`` words.
    Words common to the whole group sort last and are not join keys for a line with more than ``k`` other words.
    Repeated occurrences of a word within a line count as distinct words.
    """
    exploded_word = explode_outer(_split_words(col("line"))).alias("word")
    words = lines.join(crowds, "node").select("crowd", "node", "n_words", exploded_word)
    word_occurrences = (
        words.groupBy(*words.columns)
        .count()
        .withColumn("repeat", explode(sequence(lit(1), "count")))
    )
    word_buckets = word_occurrences.select(
        "crowd", "node", "n_words", xxhash64("crowd", "word", "repeat").alias("bucket")
    )
    with stored_briefly(word_buckets) as keys:
        shared_keys = (
            keys.groupBy("bucket").agg(count("*").alias("uses")).filter("uses > 1")
        )
        # Rank from the most frequent word so that words unique to one line, which are the rarest, can be left out.
        frequency_rank = row_number().over(
            Window.partitionBy("crowd", "node").orderBy(desc("uses"), "bucket")
        )
        ranked = skew_join(keys, shared_keys, ["bucket"], "inner").withColumn(
            "n_rarer", col("n_words") - frequency_rank
        )
        rarest_words = ranked.filter(
            col("n_rarer") <= _max_missing_ngrams(col("n_words"), 1, min_similarity)
        )
        return store(rarest_words.select("bucket", "node")).withColumns(
            {"probes": lit(True), "listed": lit(True)}
        )


def _with_line_text(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``line`` column to ``lines`` by looking up the text at each row's ``place`` in ``docs``."""
    lines_by_doc = lines.groupBy("place.doc", "place.tag").agg(
        collect_list(struct("*")).alias("wanted")
    )

    def attach_text(doc_lines: Column) -> Column:
        return transform(
            "wanted", lambda one: one.withField("line", doc_lines[one.place.line_no])
        )

    # Deduplicate documents so each line is emitted once; otherwise its words would cancel out in the fine sketch's XOR.
    joined = (
        keyed(docs, "text")
        .join(lines_by_doc.hint("shuffle_hash"), DOC_KEY)
        .dropDuplicates(DOC_KEY)
    )
    return joined.select(inline(let(split("text", "\n"), attach_text)))


def _with_encoded_words(lines: DataFrame) -> DataFrame:
    """Add a ``letters`` column that encodes each word as one character. It is null for long lines."""
    encoded_words = _encode_words_as_chars(_split_words(col("line")))
    return lines.withColumn(
        "letters", when(col("n_words") <= _SHORT_LINE_WORDS, encoded_words)
    )


def _build_fine_sketches(lines: DataFrame) -> DataFrame:
    """Return each line's ``n_words`` and a ``sketch`` with several bits per word, stored as ``2**k`` 64-bit blocks."""
    min_bits = greatest(
        col("n_words").cast("long") * _FINE_BITS_PER_WORD, lit(_MIN_FINE_BITS)
    )
    with_width = lines.withColumn("width", F.pow(2, ceil(log2(min_bits))).cast("long"))
    # Flip the first bit of every block two extra times, so blocks with no words still produce a row.
    block_starts = sequence(lit(0), col("width") - 1, lit(64))
    word_bits = transform(
        _split_words(col("line")), lambda word: pmod(F.hash(word), "width")
    )
    bits = with_width.select(
        "node",
        "n_words",
        explode_outer(concat(word_bits, block_starts, block_starts)).alias("bit"),
    )
    bits_by_block = bits.groupBy("node", "n_words", shiftright("bit", 6).alias("part"))
    blocks = bits_by_block.agg(
        bit_xor(expr("shiftleft(1L, int(bit % 64))")).alias("bits")
    )
    sorted_blocks = sort_array(collect_list(struct("part", "bits")))
    return blocks.groupBy("node", "n_words").agg(sorted_blocks["bits"].alias("sketch"))


def _allowed_edits(min_similarity: float, n_words: Column) -> Column:
    return floor(n_words * (1 - min_similarity) + 1e-9).cast("int")


def _may_match(min_similarity: float, one: Column, other: Column) -> Column:
    """Check whether two line summaries could belong to similar lines. There are no false negatives."""
    hamming_distance = sum(
        bit_count(one[name].bitwiseXOR(other[name])) for name in _SKETCH_COLUMNS
    )
    return _is_within_hamming_bound(
        min_similarity, one.n_words, other.n_words, hamming_distance
    )


def _is_within_hamming_bound(
    min_similarity: float,
    n_words: Column,
    n_other_words: Column,
    hamming_distance: Column,
) -> Column:
    """Check the sketch distance against the edit limit. A substitution flips at most two bits and an insertion one."""
    max_edits = _allowed_edits(min_similarity, greatest(n_words, n_other_words))
    length_diff = F.abs(n_words - n_other_words)
    return (length_diff <= max_edits) & (
        hamming_distance <= 2 * max_edits - length_diff
    )


def _hamming_distance(one: Column, other: Column) -> Column:
    """Return the Hamming distance between two fine sketches, after XOR-folding the wider one to the narrower width."""
    size = least(F.size(one), F.size(other))

    def xor_slice(acc: Column, start: Column) -> Column:
        return zip_with(
            acc, F.slice(concat(one, other), start, size), lambda a, b: a.bitwiseXOR(b)
        )

    starts = sequence(size + 1, F.size(one) + F.size(other), size)
    diff_blocks = aggregate(starts, F.slice(one, 1, size), xor_slice)
    return aggregate(diff_blocks, lit(0), lambda acc, block: acc + bit_count(block))


def _verify(
    lines: DataFrame,
    sketches: DataFrame,
    min_similarity: float,
    words_per_pass: int,
    pairs: DataFrame,
) -> DataFrame:
    """Return the candidate ``pairs`` whose lines reach ``min_similarity``.

    Verifying a pair shuffles a copy of its text. Pairs are prefiltered by their fine ``sketches`` and processed in
    passes of about ``words_per_pass`` words, so disk usage for text does not grow with the number of pairs. Lines that
    share a passage produce many near misses, so short lines are first compared by their encoded words (``letters``).
    """
    lengths = col("low_n_words"), col("high_n_words")
    is_candidate = _is_within_hamming_bound(
        min_similarity,
        *lengths,
        _hamming_distance(col("low_sketch"), col("high_sketch")),
    )
    candidates = store(
        _with_ends(pairs, sketches)
        .filter(is_candidate)
        .select(*PAIR_COLUMNS, greatest(*lengths).alias("n_words"))
    )
    n_passes = total(candidates, "n_words") // words_per_pass + 1
    max_edits = _allowed_edits(min_similarity, col("n_words"))

    def verify_batch(pass_index: int) -> DataFrame:
        batch = candidates.filter(pmod(xxhash64(*PAIR_COLUMNS), n_passes) == pass_index)
        edit_distance = call_function(
            "levenshtein", col("low_letters"), col("high_letters"), max_edits
        )
        prefiltered = _with_ends(batch, lines.select("node", "letters")).filter(
            ~edit_distance.eqNullSafe(-1)
        )
        with_text = _with_ends(
            prefiltered.select(*batch.columns), lines.select("node", "line")
        )
        return store(
            with_text.filter(
                is_within_edit_distance(col("low_line"), col("high_line"), max_edits)
            ).select(*PAIR_COLUMNS)
        )

    return reduce(DataFrame.union, map(verify_batch, range(n_passes)))


def _with_ends(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to both sides of each pair, adding its columns as ``low_<name>`` and ``high_<name>``."""
    for side in PAIR_COLUMNS:
        pairs = pairs.join(
            nodes.toDF(
                *(
                    side if name == "node" else f"{side}_{name}"
                    for name in nodes.columns
                )
            ),
            side,
        )
    return pairs


def is_within_edit_distance(one: Column, other: Column, max_edits: Column) -> Column:
    """Check whether the word-level edit distance between two lines is at most ``max_edits``.

    Edit distance takes quadratic time, so the common prefix and suffix, which do not affect it, are stripped first.
    Cheap bounds then decide most pairs: the number of differing positions is an upper bound, and the number of words
    found only in the first line is a lower bound.
    """

    def check_distance(words: Column) -> Column:
        upper_bound = F.size(
            array_remove(
                zip_with(words[0], words[1], lambda a, b: a.eqNullSafe(b)), True
            )
        )
        lower_bound = F.size(array_except(words[0], words[1]))
        edit_distance = call_function(
            "levenshtein",
            _encode_words_as_chars(words[0]),
            _encode_words_as_chars(words[1]),
            max_edits,
        )
        return (
            when(upper_bound <= max_edits, True)
            .when(lower_bound > max_edits, False)
            .otherwise(edit_distance >= 0)
        )

    without_prefix = let(
        array(one.cast("binary"), other.cast("binary")),
        partial(_strip_common_affix, True),
    )
    without_affixes = let(without_prefix, partial(_strip_common_affix, False))
    return let(
        transform(without_affixes, lambda line: _split_words(line.cast("string"))),
        check_distance,
    )


def _strip_common_affix(at_start: bool, pair: Column) -> Column:
    """Strip the common prefix (if ``at_start``) or suffix from two lines given as bytes, without splitting a word."""
    min_length = least(length(pair[0]), length(pair[1]))

    def get_affix(line: Column, size: Column) -> Column:
        return substring(line, 1 if at_start else -size, size)

    def extend_affix(size: Column, exponent: Column) -> Column:
        next_size = size + call_function("shiftleft", lit(1), exponent)
        return when(
            (next_size <= min_length)
            & (get_affix(pair[0], next_size) == get_affix(pair[1], next_size)),
            next_size,
        ).otherwise(size)

    def trim_to_word_boundary(size: Column) -> Column:
        return size - octet_length(
            substring_index(
                get_affix(pair[0], size).cast("string"), " ", -1 if at_start else 1
            )
        )

    def strip_affix(size: Column) -> Column:
        return transform(
            pair,
            lambda line: substring(
                line, size + 1 if at_start else 1, length(line) - size
            ),
        )

    exponents = sequence(log2(min_length + 1).cast("int"), lit(0), lit(-1))
    return let(
        aggregate(exponents, lit(0), extend_affix, trim_to_word_boundary), strip_affix
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Hash each word to one of the 2**20 code points above U+FFFF, so ``levenshtein`` counts word-level edits."""
    code_points = transform(
        words,
        lambda word: lpad(F.hex(pmod(xxhash64(word), 1 << 20) + (1 << 16)), 8, "0"),
    )
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def _find_duplicate_lines(occurrences: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each document's ``removed`` line numbers: those that are not the first occurrence in their cluster."""
    clustered = store(
        skew_join(
            occurrences, clusters.hint("shuffle_hash"), _LINE_KEY, "inner"
        ).select(*_OCCURRENCE_KEY, "root")
    )
    position = struct(*_OCCURRENCE_KEY)
    first_occurrences = clustered.groupBy("root").agg(F.min(position).alias("first"))
    duplicates = skew_join(
        clustered,
        first_occurrences.hint("shuffle_hash"),
        ["root"],
        "inner",
        position != col("first"),
    )
    return duplicates.groupBy(*DOC_KEY).agg(collect_set("line_no").alias("removed"))


def _remove_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    rewritten_row = col("row").withField(
        "text", let(split("row.text", "\n"), join_remaining_lines)
    )
    non_empty_rows = F.filter(
        array(rewritten_row), lambda row: row.text.rlike(r"[\p{L}\p{M}\p{N}]")
    )
    rows = when(isnull("removed"), array("row")).otherwise(non_empty_rows)
    return (
        keyed_rows(docs)
        .join(duplicate_lines.hint("shuffle_hash"), DOC_KEY, "left")
        .select(inline(rows))
    )
