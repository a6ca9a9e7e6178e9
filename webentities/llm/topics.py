"""Derive a topic from each document's vocabulary, for corpora without a topic column."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from webentities.llm.support.frames import map_slices
from webentities.llm.support.words import WordBatch

# Shorter words are mostly function words, which indicate the language rather than the topic.
_CONTENT_WORD_BYTES = 7


def word_profile(text: Column, n_topics: int = 8) -> Column:
    """Return a struct of the text's word count, ``n_tokens``, and its zero-based ``topic``.

    Content words are hashed into ``n_topics`` buckets and the most frequent bucket is the topic, so texts
    dominated by the same terms share a topic. No training is needed and each text is processed
    independently. Ties go to the lowest bucket, and a text without content words has a null topic.
    """

    def profile_batch(texts: pa.Array) -> pa.StructArray:
        words = WordBatch(pc.ascii_lower(texts))
        bins = np.repeat(np.arange(len(texts)), words.counts) * n_topics + (
            words.hashes() % n_topics
        ).view(np.int64)
        is_content = words.ends - words.starts >= _CONTENT_WORD_BYTES
        topic_counts = np.bincount(
            bins[is_content], minlength=len(texts) * n_topics
        ).reshape(-1, n_topics)
        topics = pa.array(
            topic_counts.argmax(axis=1), pa.int32(), mask=~topic_counts.any(axis=1)
        )
        return pa.StructArray.from_arrays([words.counts, topics], ["n_tokens", "topic"])

    return map_slices(text, lambda: profile_batch, "n_tokens bigint, topic int")
