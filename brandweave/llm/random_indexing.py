"""Random-indexing word vectors (Kanerva et al., 2000), pooled into one feature vector per document.

Every word has a fixed, sparse, random index vector with a few +1 and -1 entries. A word's vector is the sum of its
neighbours' index vectors over the whole corpus, so words that occur in similar contexts get similar vectors. The most
frequent words each have a dedicated row in the vector table. Rare and unseen words are hashed into rows shared by
words of the same shape, which keeps the table small enough to broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brandweave.llm.words import Words, iter_chunks, hash_strings, contains_pattern
from brandweave.schemas import LONG, build_schema
from brandweave.workspace import materialize, measure, release

DIMENSIONS, NONZEROS = 64, 4
NEIGHBOUR_DISTANCES = (1, 2)
DIMENSION_COLUMNS = [f"d{dimension}" for dimension in range(DIMENSIONS)]

# A word's shape is defined by the first start pattern and the first end pattern that it matches, if any.
WORD_START_PATTERNS = (r"^\p{Ll}", r"^\p{Lu}(\P{Lu}|$)", r"^\p{L}")
WORD_END_PATTERNS = (r"^\p{L}+$", r"^\p{L}+[.,;:?!]$", r"[\p{L}\p{N}]$")
ROWS_PER_SHAPE = 1024
NUM_HASHED_ROWS = (
    (len(WORD_START_PATTERNS) + 1) * (len(WORD_END_PATTERNS) + 1) * ROWS_PER_SHAPE
)
# Rows for frequent words come after the hashed rows. Rarer words have too little context for a dedicated vector.
MIN_OCCURRENCES = 5
EMPTY_VOCABULARY = np.empty(0, np.uint64)
# Weight the pooled features so that a whole vector counts as much as one of the four summary statistics.
FEATURE_WEIGHTS = np.repeat([DIMENSIONS**-0.5, 1], [2 * DIMENSIONS, 4])
WORDS_PER_BATCH = 1 << 16
# Number of table rows copied per batch, and number of word counts that a task buffers before flushing.
ROWS_AT_ONCE, COUNTS_AT_ONCE = 2048, 1 << 19
# The final table is fetched to the driver in at most this many partitions, with one job per partition.
NUM_FETCHES = 8


def find_frequent_words(documents: DataFrame, max_words: int) -> np.ndarray:
    """Return the sorted hashes of up to `max_words` most frequent words. Tied words are all kept or all dropped."""
    partials = documents.select("text").mapInArrow(
        partial_counts, build_schema(word=LONG, uses=LONG)
    )
    # Counts are already combined map-side. Repartitioning first avoids building a hash table of each task's words.
    counts = (
        partials.repartition("word").groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    counts = materialize(counts.filter(col("uses") >= MIN_OCCURRENCES))
    histogram = (
        counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    count_cutoff = (
        histogram["uses"]
        .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > max_words]
        .max(initial=0)
    )
    top_words = counts.filter(col("uses") > int(count_cutoff)).select("word").toArrow()
    release(counts)
    return np.sort(top_words["word"].to_numpy().view(np.uint64))


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each `word` hash in a partition with its count, `uses`. A large partition can emit a word repeatedly."""
    hashes = counts = np.empty(0, np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            words = Words.of(batch["text"][chunk])
            hashes = np.append(hashes, hash_strings(words.vocabulary).view(np.int64))
            hashes, inverse_indexes = np.unique(hashes, return_inverse=True)
            counts = np.bincount(
                inverse_indexes, np.append(counts, np.bincount(words.codes))
            ).astype(np.int64)
            if len(hashes) >= COUNTS_AT_ONCE:
                yield from pa.table({"word": hashes, "uses": counts}).to_batches(
                    WORDS_PER_BATCH
                )
                hashes = counts = np.empty(0, np.int64)
    yield from pa.table({"word": hashes, "uses": counts}).to_batches(WORDS_PER_BATCH)


def train_word_vectors(
    documents: DataFrame, seed: int = 0, frequent: np.ndarray = EMPTY_VOCABULARY
) -> np.ndarray:
    """Train a table of unit vectors on every word in the `text` column. Rows that no word maps to are zero.

    Each task pre-aggregates its own table, so only one table per task is shuffled. The sums are integers and do not
    depend on partitioning. Normalization also runs on the executors, so the driver holds only the final table.
    """
    schema = build_schema(row=LONG, **dict.fromkeys(DIMENSION_COLUMNS, LONG))
    partials = documents.select("text").mapInArrow(
        partial(partial_sums, seed=seed, frequent=frequent), schema
    )
    sum_exprs = {name: F.sum(name).alias(name) for name in DIMENSION_COLUMNS}
    totals = materialize(
        partials.repartition("row").groupBy("row").agg(*sum_exprs.values())
    )
    common_direction = _l2_normalize(
        np.array([total or 0 for total in measure(totals, **sum_exprs)], np.float64)
    )
    slices = totals.coalesce(NUM_FETCHES).mapInArrow(
        partial(_iter_unit_vector_slices, common=common_direction),
        "rows binary, values binary",
    )
    vectors = np.zeros((NUM_HASHED_ROWS + len(frequent), DIMENSIONS), np.float32)
    for index_bytes, vector_bytes in slices.toLocalIterator():
        vectors[np.frombuffer(index_bytes, np.int64)] = np.frombuffer(
            vector_bytes, np.float32
        ).reshape(-1, DIMENSIONS)
    release(totals)
    return vectors


def _iter_unit_vector_slices(
    totals: Iterator[pa.RecordBatch], common: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the final table as serialized row indexes (`rows`) and unit vectors (`values`)."""
    for batch in totals:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            chunk = batch.slice(start, ROWS_AT_ONCE)
            sums = np.column_stack(
                [chunk[name].to_numpy() for name in DIMENSION_COLUMNS]
            ).astype(np.float64)
            # All words co-occur with the most frequent ones, so project out that common direction to separate them.
            vectors = _l2_normalize(sums - np.outer(sums @ common, common)).astype(
                np.float32
            )
            yield pa.record_batch(
                {
                    "rows": [chunk["row"].to_numpy().tobytes()],
                    "values": [vectors.tobytes()],
                }
            )


def partial_sums(
    batches: Iterator[pa.RecordBatch], seed: int, frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Accumulate `sum_context_vectors` over a partition in a single table, then yield it in slices keyed by `row`."""
    sums = np.zeros((NUM_HASHED_ROWS + len(frequent), DIMENSIONS), np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            sum_context_vectors(batch["text"][chunk], seed, frequent, onto=sums)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    for start in range(0, len(nonzero_rows), ROWS_AT_ONCE):
        row_indexes = nonzero_rows[start : start + ROWS_AT_ONCE]
        yield pa.record_batch(
            [row_indexes, *np.ascontiguousarray(sums[row_indexes].T)],
            ["row", *DIMENSION_COLUMNS],
        )


def sum_context_vectors(
    texts: pa.Array,
    seed: int,
    frequent: np.ndarray = EMPTY_VOCABULARY,
    onto: np.ndarray | None = None,
) -> np.ndarray:
    """For each table row, sum the index vectors of its words' neighbours in `texts`.

    If `onto` is given, the sums are accumulated into it in place.
    """
    words = Words.of(texts)
    row_indexes = get_word_row_indexes(words.vocabulary, frequent)[words.codes]
    text_indexes = words.owners
    num_rows = NUM_HASHED_ROWS + len(frequent)
    sums = (
        np.zeros(num_rows * DIMENSIONS, np.int64) if onto is None else onto.reshape(-1)
    )
    for distance in NEIGHBOUR_DISTANCES:
        is_same_text = text_indexes[:-distance] == text_indexes[distance:]
        left = row_indexes[:-distance][is_same_text]
        right = row_indexes[distance:][is_same_text]
        row_offsets = np.concatenate([left, right]) * DIMENSIONS
        neighbours = np.concatenate([right, left])
        for i, dimensions in enumerate(get_nonzero_dimensions(seed, num_rows)):
            np.add.at(sums, row_offsets + dimensions[neighbours], (-1) ** i)
    return sums.reshape(num_rows, DIMENSIONS)


def get_nonzero_dimensions(seed: int, num_rows: int = NUM_HASHED_ROWS) -> np.ndarray:
    """Return the nonzero dimensions of each row's index vector. Their values alternate between +1 and -1."""
    return np.random.default_rng(seed).integers(DIMENSIONS, size=(NONZEROS, num_rows))


def get_word_row_indexes(
    vocabulary: pa.Array, frequent: np.ndarray = EMPTY_VOCABULARY
) -> np.ndarray:
    shape_ids = np.zeros(len(vocabulary), np.int64)
    for patterns in (WORD_START_PATTERNS, WORD_END_PATTERNS):
        first_match = np.select(
            [contains_pattern(vocabulary, pattern) for pattern in patterns],
            range(len(patterns)),
            len(patterns),
        )
        shape_ids = shape_ids * (len(patterns) + 1) + first_match
    hashes = hash_strings(vocabulary)
    hashed_rows = shape_ids * ROWS_PER_SHAPE + (hashes % ROWS_PER_SHAPE).astype(
        np.int64
    )
    frequent_indexes = frequent.searchsorted(hashes)
    is_frequent = frequent_indexes < len(frequent)
    is_frequent[is_frequent] = (
        frequent[frequent_indexes[is_frequent]] == hashes[is_frequent]
    )
    return np.where(is_frequent, NUM_HASHED_ROWS + frequent_indexes, hashed_rows)


def pool(
    texts: pa.Array, vectors: np.ndarray, frequent: np.ndarray = EMPTY_VOCABULARY
) -> np.ndarray:
    """Pool word vectors into one feature row per text. A text without words gets a row of zeros.

    The features are the mean and standard deviation of the word vectors, the norm of the mean, the mean similarity of
    adjacent words, the entropy of the words' distribution over table rows, and the log word count.
    """
    features = np.zeros((len(texts), len(FEATURE_WEIGHTS)), np.float32)
    for chunk in iter_chunks(texts):
        words = Words.of(texts[chunk])
        indexes_by_text = np.split(
            get_word_row_indexes(words.vocabulary, frequent)[words.codes],
            words.offsets[1:-1],
        )
        for text_index, row_indexes in enumerate(indexes_by_text, chunk.start):
            if len(row_indexes):
                features[text_index] = _pool_text_vectors(row_indexes, vectors)
    return features


def _pool_text_vectors(row_indexes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    unique_indexes, counts = np.unique(row_indexes, return_counts=True)
    frequencies = (counts / len(row_indexes)).astype(np.float32)
    word_vectors = vectors.take(unique_indexes, axis=0)
    mean = frequencies @ word_vectors
    std = np.sqrt(np.maximum(frequencies @ word_vectors**2 - mean**2, 0))
    chunks = (
        vectors.take(row_indexes[start : start + WORDS_PER_BATCH + 1], axis=0)
        for start in range(0, len(row_indexes), WORDS_PER_BATCH)
    )
    adjacent_similarity = sum(np.vdot(chunk[:-1], chunk[1:]) for chunk in chunks) / len(
        row_indexes
    )
    summary_stats = [
        np.sqrt(mean @ mean),
        adjacent_similarity,
        -frequencies @ np.log(frequencies),
        np.log(len(row_indexes)),
    ]
    return np.concatenate([mean, std, summary_stats])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
