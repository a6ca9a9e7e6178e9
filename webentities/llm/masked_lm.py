"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each word is masked in turn and predicted from its left and right context, and the conditional
log-probabilities are summed. The model is fitted on the full corpus: exact word and byte counts
determine the vocabulary and the initial weights, and every epoch reads every document. Each task
trains a replica of the network on its own partition, and the replicas' weights are then averaged.

The vocabulary is an unbounded table of all words seen at least twice. The most frequent words (the head)
each have a dedicated token in the network. Any other word (the tail) maps to a class token, based on its
length and last byte, and has probability P(class | context) * count(word) / count(class). Only
out-of-vocabulary (OOV) words use the spelling model, which splits the remaining class count by byte frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    ifnull,
    lit,
    log,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from webentities.llm.support.arrays import to_list_array, offsets, iter_slices
from webentities.llm.support.frames import unique_column_name, use_small_batches
from webentities.llm.support.words import WordBatch
from webentities.llm.window_network import WindowNetwork
from webentities.operators.balance import join_lookup
from webentities.sources.filesystem import join
from webentities.sources.workspace import materialise, materialise_steps

# Minimum count for a word to enter the vocabulary, regardless of corpus size.
_MIN_WORD_COUNT = 2

# Words of at least this many bytes are assigned a class by their last byte only.
_LONG_WORD = 16

# Fallback token for word classes that do not occur in the corpus.
_UNKNOWN_TOKEN = 0

_WHITESPACE_BYTES = list(b"\t\n\v\f\r ")
_HEAD_SLOTS = 1 << 17
_SCORE_BATCH_SIZE = 65_536
_UPDATE_BATCH_SIZE = 32_768
_WEIGHTS_PER_ROW = 2048

# Bytes of text to split and hash at a time, sized to fit in the CPU cache.
_SPLIT_BATCH_SIZE = 1 << 18

# The batch size grows within a task: many small steps early on, then fewer, more efficient ones on large partitions.
_FIRST_BATCH, _LARGEST_BATCH = 128, 8192

# Each row is either a text or a distinct tail word in a block of texts. Texts reference words by index (``place``).
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "digest": pa.binary(),
        "n_tokens": pa.int64(),
        "log_likelihood": pa.float64(),
        "places": pa.list_(pa.int32()),
        "place": pa.int32(),
        "key": pa.int64(),
        "spelled": pa.float32(),
    }
)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Each text's words are split across the ``epochs``, so each is predicted once.

    ``n_words`` is the size of the head. It doesn't limit the vocabulary.
    """

    n_words: int = 16_384
    radius: int = 2
    epochs: int = 2
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True, eq=False)
class TokenModel:
    """Model state sent to every task: token ``counts``, byte counts and network weights.

    Token 0 is followed by the word hashes in ``head``, then by the ``classes``. ``spelled_counts`` is the part
    of each token's count reserved for OOV words. In ``byte_counts``, the space byte is the end-of-word marker.
    """

    head: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    spelled_counts: np.ndarray
    byte_counts: np.ndarray
    radius: int
    weights: np.ndarray


@dataclass(frozen=True, eq=False)
class MaskedModel:
    """A token model (``tokens``) and its ``vocabulary``, a table of word hashes (``key``) and counts (``n``)."""

    tokens: TokenModel
    vocabulary: DataFrame

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two Parquet tables under ``path``."""
        row = pa.table({name: [value] for name, value in vars(self.tokens).items()})
        spark.createDataFrame(row).write.parquet(join(path, "tokens"))
        self.vocabulary.write.parquet(join(path, "vocabulary"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MaskedModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(join(path, "tokens")).toArrow().to_pandas().iloc[0]
        return cls(TokenModel(**row), spark.read.parquet(join(path, "vocabulary")))


def fit(documents: DataFrame, config: Training = Training()) -> MaskedModel:
    """Train on ``text``, deterministically for a given partitioning and config. Empty input gives an empty model."""
    texts = documents.select("text")
    use_small_batches(texts.sparkSession)
    totals = materialise_steps(
        texts.sparkSession, lambda: _corpus_counts(texts), "word-counts"
    )
    vocabulary = totals.where(col("class").isNotNull() & (col("n") >= _MIN_WORD_COUNT))
    model = _init_model(totals, vocabulary, config)
    for epoch in range(config.epochs):
        model = _train_epoch(model, texts, config, epoch)
    return MaskedModel(model, vocabulary.select("key", "n"))


def score(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Add each text's ``n_tokens``, total ``log_likelihood`` and per-token ``log_perplexity``.

    Texts are never truncated. A null or blank text has no tokens, a log-likelihood of 0 and a null
    perplexity. Scores are joined back on a digest of the text, so duplicate rows are allowed and no id is needed.
    Existing columns are preserved unless an output column has the same name.
    """
    spark = documents.sparkSession
    digest = unhex(sha2(ifnull("text", lit("")), 256))
    use_small_batches(spark)
    texts = documents.select("text", digest.alias("digest"))
    scores = materialise_steps(
        spark,
        lambda: _text_scores(texts, model.tokens, model.vocabulary),
        "text-scores",
    )

    key_col = unique_column_name(documents, "digest")
    score_col = unique_column_name(documents, "score")
    scored = join_lookup(
        documents.withColumn(key_col, digest),
        scores.toDF(key_col, score_col),
        [key_col],
        "left",
    )
    scored = scored.withColumns(
        {name: col(score_col)[name] for name in ("n_tokens", "log_likelihood")}
    ).drop(key_col, score_col)
    return scored.withColumn(
        "log_perplexity", -try_divide("log_likelihood", "n_tokens")
    )


def _text_scores(
    texts: DataFrame, model: TokenModel, vocabulary: DataFrame
) -> DataFrame:
    """Return one ``score`` per ``digest``. Each tail word is looked up in the vocabulary once per block of texts."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            yield from _compute_partial_scores(batch, block_id, model)

    partials = materialise(
        texts.mapInArrow(score_partition, from_arrow_schema(_PARTIAL_SCORE_SCHEMA)),
        "drafts",
    )
    words = partials.where(col("key").isNotNull()).select(
        col("block").alias("asker"), "place", "key", "spelled"
    )
    log_count = coalesce(log("n").cast("float"), "spelled").alias("log_count")
    word_counts = join_lookup(words, vocabulary, ["key"], "left").select(
        "asker", "place", log_count
    )
    blocks = (
        partials.where(col("key").isNull())
        .drop("place", "key", "spelled")
        .groupBy("block")
    )
    scores = blocks.cogroup(word_counts.groupBy("asker")).applyInArrow(
        _finalize_scores, "digest binary, n_tokens bigint, log_likelihood double"
    )
    return scores.groupBy("digest").agg(
        F.max(struct("n_tokens", "log_likelihood")).alias("score")
    )


def _compute_partial_scores(
    batch: pa.RecordBatch, block_id: int, model: TokenModel
) -> Iterator[pa.RecordBatch]:
    """Yield text scores that exclude the tail words' log counts, followed by the distinct tail words.

    ``spelled`` is the fallback log count for a word that is missing from the vocabulary.
    """

    def build_batch(n_rows: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        nulls = {
            field.name: pa.nulls(n_rows, field.type) for field in _PARTIAL_SCORE_SCHEMA
        }
        return pa.record_batch(
            nulls | columns | {"block": np.full(n_rows, block_id)},
            _PARTIAL_SCORE_SCHEMA,
        )

    network = WindowNetwork(model.counts, model.radius)
    slice_scores = [
        _token_scores(texts, model, network) for texts in iter_slices(batch["text"])
    ]
    n_tokens, sums, n_tail, hashes, oov_scores = map(np.concatenate, zip(*slice_scores))
    keys, indices, unique_idx = _unique_hashes(hashes)
    indices = to_list_array(
        indices, np.repeat(np.arange(len(batch)), n_tail), len(batch)
    )
    yield build_batch(
        len(batch),
        digest=batch["digest"],
        n_tokens=n_tokens,
        log_likelihood=sums,
        places=indices,
    )
    yield build_batch(
        len(keys),
        place=np.arange(len(keys), dtype=np.int32),
        key=keys,
        spelled=oov_scores[unique_idx],
    )


def _token_scores(
    texts: pa.Array, model: TokenModel, network: WindowNetwork
) -> tuple[np.ndarray, ...]:
    """Return each text's word count, partial score and tail word count, then each tail word's hash and OOV score."""
    tokens = _Tokens(texts, model)
    tail_idx = np.flatnonzero(~tokens.in_head)
    scores = np.where(tokens.in_head, 0.0, -np.log(model.counts)[tokens.ids])
    for start in range(0, len(scores), _SCORE_BATCH_SIZE):
        batch = slice(start, start + _SCORE_BATCH_SIZE)
        scores[batch] += network.log_probabilities(
            model.weights, tokens.windows(batch), tokens.ids[batch]
        )
    oov_scores = (
        np.log(model.spelled_counts[tokens.ids[tail_idx]])
        + _spelling_scores(tokens, model)[tail_idx]
    )
    sums = np.bincount(tokens.rows, scores, len(texts))
    n_tail = np.bincount(tokens.rows[tail_idx], None, len(texts))
    return (
        tokens.counts,
        sums,
        n_tail,
        tokens.hashes[tail_idx],
        oov_scores.astype(np.float32),
    )


def _spelling_scores(tokens: "_Tokens", model: TokenModel) -> np.ndarray:
    """Return the log-probability of each word's bytes and end marker, conditioned on its class token if it has one."""
    byte_logp = np.log((model.byte_counts + 1) / (model.byte_counts + 1).sum())
    end_logp = byte_logp[ord(" ")]
    continue_logp = np.logaddexp.reduce(np.delete(byte_logp, _WHITESPACE_BYTES))
    byte_logp[_WHITESPACE_BYTES] = 0
    prefix_len, last_byte = np.divmod(model.classes, 256)
    class_logp = (
        prefix_len * continue_logp
        + byte_logp[last_byte]
        + np.where(prefix_len + 1 < _LONG_WORD, end_logp, 0)
    )
    token_logp = np.append(np.zeros(1 + len(model.head)), class_logp)
    sums = [
        np.add.reduceat(byte_logp[words.data], words.starts) for words in tokens.parts
    ]
    return np.concatenate(sums) + end_logp - token_logp[tokens.ids]


def _finalize_scores(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Add the tail words' log counts to a block's partial scores."""
    log_counts = np.empty(len(words))
    indices = texts["places"].combine_chunks()
    log_counts[words["place"].to_numpy()] = words["log_count"].to_numpy()
    tail_sums = np.bincount(
        indices.value_parent_indices(),
        log_counts[indices.flatten().to_numpy()],
        len(texts),
    )
    sums = texts["log_likelihood"].to_numpy() + tail_sums
    return pa.table(
        {
            "digest": texts["digest"],
            "n_tokens": texts["n_tokens"],
            "log_likelihood": sums,
        }
    )


def _train_epoch(
    model: TokenModel, texts: DataFrame, config: Training, epoch: int
) -> TokenModel:
    """Train one replica per partition with AdaGrad, then average them, weighted by the number of words predicted."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(model.counts, model.radius)
        weights = model.weights.copy()
        grad_sq_sum, n_seen = np.ones_like(weights), 0
        for windows, ids in _masked_batches(model, batches, config, epoch):
            gradient = network.gradient(weights, windows, ids)
            for start in range(0, len(weights), _UPDATE_BATCH_SIZE):
                chunk = slice(start, start + _UPDATE_BATCH_SIZE)
                _adagrad_step(
                    weights[chunk],
                    grad_sq_sum[chunk],
                    gradient[chunk],
                    config.learning_rate,
                )
            n_seen += len(ids)
        if n_seen:
            parts = np.array_split(weights, -(-len(weights) // _WEIGHTS_PER_ROW))
            yield pa.record_batch(
                {
                    "part": range(len(parts)),
                    "weights": parts,
                    "n": [float(n_seen)] * len(parts),
                }
            )

    replicas = texts.mapInArrow(
        train_partition, "part bigint, weights array<float>, n double"
    )
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("weights"), col("n")), "float32"
    )
    parts = (
        replicas.groupBy("part")
        .agg(mean.alias("weights"))
        .toArrow()
        .sort_by("part")["weights"]
    )
    return (
        replace(model, weights=pc.list_flatten(parts).to_numpy())
        if len(parts)
        else model
    )


def _adagrad_step(
    weights: np.ndarray,
    grad_sq_sum: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad update in place. Overwrites ``gradient``."""
    scratch = np.square(gradient)
    grad_sq_sum += scratch
    gradient *= learning_rate
    gradient /= np.sqrt(grad_sq_sum, scratch)
    weights -= gradient


def _masked_batches(
    model: TokenModel, batches: Iterator[pa.RecordBatch], config: Training, epoch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield context windows and their masked tokens. The order is seeded by the texts, so retries are deterministic.

    A word's epoch depends only on its own text, so no word is skipped if batch boundaries change between epochs.
    """
    batch_size = _FIRST_BATCH
    for texts in (part for batch in batches for part in iter_slices(batch["text"])):
        tokens = _Tokens(texts, model)
        rng = np.random.default_rng([config.seed, epoch, tokens.ids.sum()])
        masked = tokens.dealt_to(epoch, config.epochs)
        rng.shuffle(masked)
        while len(masked):
            yield tokens.windows(masked[:batch_size]), tokens.ids[masked[:batch_size]]
            masked = masked[batch_size:]
            batch_size = min(batch_size + batch_size // 16, _LARGEST_BATCH)


class _Tokens:
    """A batch of texts encoded as token ids. Padding tokens keep context windows from crossing text boundaries."""

    def __init__(self, texts: pa.Array, model: TokenModel):
        self.parts, hashes, classes = zip(*_split(texts))
        self.counts = np.concatenate([words.counts for words in self.parts])
        self.hashes = np.concatenate(hashes)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        head_idx = _lookup_head_indices(model.head, self.hashes)
        class_to_token = np.full(256 * _LONG_WORD, _UNKNOWN_TOKEN)
        class_to_token[model.classes] = np.arange(
            1 + len(model.head), len(model.counts)
        )
        self.in_head = head_idx >= 0
        self.ids = np.where(
            self.in_head, head_idx + 1, class_to_token.take(np.concatenate(classes))
        )

        self._places = np.arange(len(self.ids)) + (self.rows + 1) * model.radius
        self._padded = np.full(
            len(self.ids) + (len(texts) + 1) * model.radius, len(model.counts), np.int32
        )
        self._padded[self._places] = self.ids
        self._steps = np.delete(
            np.arange(-model.radius, model.radius + 1), model.radius
        )

    def windows(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the context window around each selected token, excluding the token itself."""
        positions = self._places[indices]
        return np.stack(
            [self._padded.take(positions + offset) for offset in self._steps],
            axis=1,
            dtype=np.int64,
        )

    def dealt_to(self, epoch: int, n_epochs: int) -> np.ndarray:
        """Return the word indices for an epoch, assigned round-robin per text with an offset set by its first token."""
        counts = self.counts[self.counts > 0]
        starts = offsets(counts)[:-1]
        shifts = (epoch - self.ids[starts]) % n_epochs
        sizes = (counts - shifts + n_epochs - 1) // n_epochs
        return np.arange(sizes.sum()) * n_epochs + np.repeat(
            starts + shifts - offsets(sizes)[:-1] * n_epochs, sizes
        )


def _lookup_head_indices(head: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in ``head``, or -1. Slots are keyed on the low bits, so only collisions need a search."""
    slots = head & (_HEAD_SLOTS - 1)
    slot_to_index = np.full(_HEAD_SLOTS, len(head), np.int32)
    np.minimum.at(slot_to_index, slots, np.arange(len(head), dtype=np.int32))
    has_collision = np.bincount(slot_to_index[slots], minlength=len(head) + 1) > 1
    candidates = slot_to_index.take(hashes & (_HEAD_SLOTS - 1)).astype(np.int64)
    is_found = (np.append(head, 0).take(candidates) == hashes) & (
        candidates < len(head)
    )
    indices = (candidates + 1) * is_found - 1
    unresolved = np.flatnonzero(has_collision.take(candidates) & ~is_found)
    indices[unresolved] = (
        pc.index_in(hashes[unresolved], pa.array(head)).fill_null(-1).to_numpy()
    )
    return indices


def _split(texts: pa.Array) -> Iterator[tuple[WordBatch, np.ndarray, np.ndarray]]:
    """Tokenize texts in small slices, yielding each slice's words, word hashes and word classes."""
    for words in map(WordBatch, iter_slices(texts, _SPLIT_BATCH_SIZE)):
        yield words, words.hashes().view(np.int64), _classes(words).astype(np.int16)


def _classes(words: WordBatch) -> np.ndarray:
    """Return each word's class. It depends only on the word's length and last byte, so training needs no join."""
    return (np.minimum(words.ends - words.starts, _LONG_WORD) - 1) * 256 + words.data[
        words.ends - 1
    ]


def _unique_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, the inverse indices, and the index of one occurrence of each distinct hash."""
    encoded = pc.dictionary_encode(hashes)
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return encoded.dictionary.to_numpy(), inverse, unique_idx


def _corpus_counts(texts: DataFrame) -> DataFrame:
    """Count occurrences ``n`` per ``key``: either a word hash with its ``class``, or a byte with a null class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            classes = []
            byte_counts = np.zeros(256, np.int64)
            for words, slice_hashes, slice_classes in _split(batch["text"]):
                hashes.append(slice_hashes)
                classes.append(slice_classes)
                byte_counts += np.bincount(words.data, minlength=256)
            keys, inverse, unique_idx = _unique_hashes(np.concatenate(hashes))
            yield pa.record_batch(
                {
                    "class": np.concatenate(classes)[unique_idx],
                    "key": keys,
                    "n": np.bincount(inverse),
                }
            )
            yield pa.record_batch(
                {
                    "class": pa.nulls(256, pa.int16()),
                    "key": np.arange(256),
                    "n": byte_counts,
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "class smallint, key bigint, n bigint"
    )
    return partial_counts.groupBy("class", "key").agg(F.sum("n").alias("n"))


def _init_model(
    totals: DataFrame, vocabulary: DataFrame, config: Training
) -> TokenModel:
    """Build the tokens and their counts, with weights initialised to predict the unigram distribution."""
    head = vocabulary.orderBy(desc("n"), "key").limit(config.n_words).toArrow()
    n_oov = F.sum(when(col("n") < _MIN_WORD_COUNT, col("n")).otherwise(0))
    class_counts, oov_counts = np.zeros((2, 256 * _LONG_WORD), np.int64)
    for class_id, *sums in (
        totals.where(col("class").isNotNull())
        .groupBy("class")
        .agg(F.sum("n"), n_oov)
        .collect()
    ):
        class_counts[class_id], oov_counts[class_id] = sums

    byte_counts = np.zeros(256, np.int64)
    for row in totals.where(
        col("class").isNull() & ~col("key").isin(_WHITESPACE_BYTES)
    ).collect():
        byte_counts[row.key] = row.n
    byte_counts[ord(" ")] = class_counts.sum()

    np.subtract.at(class_counts, head["class"].to_numpy(), head["n"].to_numpy())
    classes = np.argsort(-class_counts, kind="stable")[: np.count_nonzero(class_counts)]
    # Add-one smoothing per class reserves probability mass for unseen words.
    counts = np.concatenate([[1], head["n"].to_numpy(), class_counts[classes] + 1])
    oov_counts = np.concatenate(
        [[1], np.zeros(len(head), np.int64), oov_counts[classes] + 1]
    )
    weights = WindowNetwork(counts, config.radius).initial_weights(config.seed)
    return TokenModel(
        head["key"].to_numpy(),
        classes,
        counts,
        oov_counts,
        byte_counts,
        config.radius,
        weights,
    )
