"""DuckDB reference queries for independently validating the results of :mod:`webentities.plans.training`."""

_SENTENCE_WINDOW = "WINDOW sentence AS (PARTITION BY doc_id, sent_no ORDER BY tok_no)"

_SHAPED_TOKENS = r"""
SELECT * EXCLUDE (classes), coalesce(array_to_string(
    list_filter(classes, lambda class, place: place = 1 OR class <> classes[place - 1]), ''
), '') AS shape
FROM (
    SELECT *, list_transform(regexp_extract_all(word, '(?s).'), lambda letter: CASE
        WHEN regexp_matches(letter, '\p{Lu}') THEN 'X'
        WHEN regexp_matches(letter, '\pL') THEN 'x'
        WHEN regexp_matches(letter, '[0-9]') THEN 'd'
        ELSE letter
    END) AS classes
    FROM labeled_tokens
)
"""

CONTEXT_FEATURES = f"""
SELECT doc_id, sent_no, tok_no,
       lag(word) OVER sentence AS prev_word,
       lead(word) OVER sentence AS next_word,
       coalesce(list(word) OVER (sentence ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), [])
           AS left_words,
       coalesce(list(word) OVER (sentence ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), [])
           AS right_words,
       [left(word, size) FOR size IN generate_series(1, least(6, length(word)))] AS prefixes,
       [right(word, size) FOR size IN generate_series(1, least(6, length(word)))] AS suffixes,
       shape
FROM ({_SHAPED_TOKENS})
{_SENTENCE_WINDOW}
"""

CLUSTER_FEATURES = f"""
WITH classed AS (
    SELECT doc_id, sent_no, tok_no, coalesce(min(cluster_no), 0) AS cluster_no
    FROM labeled_tokens tokens
    LEFT JOIN word_clusters lexicon
        ON lexicon.word = regexp_replace(lower(tokens.word), '[0-9]', '9', 'g')
    GROUP BY doc_id, sent_no, tok_no
)
SELECT *,
       lag(cluster_no) OVER sentence AS prev_cluster_no,
       lead(cluster_no) OVER sentence AS next_cluster_no
FROM classed
{_SENTENCE_WINDOW}
"""

FEATURE_INDEX = f"""
WITH described AS (
    SELECT answer AS label, [
        'bias', 'word=' || word, 'end=' || right(word, 3), 'shape=' || shape,
        'prev=' || lag(word) OVER sentence, 'next=' || lead(word) OVER sentence,
        'from=' || lag(answer) OVER sentence
    ] AS features
    FROM ({_SHAPED_TOKENS})
    WHERE subset = 'train'
    {_SENTENCE_WINDOW}
)
SELECT feature, label, count(*) AS n, dense_rank() OVER (ORDER BY feature) - 1 AS feature_no
FROM (SELECT label, unnest(features) AS feature FROM described)
WHERE feature IS NOT NULL AND label IS NOT NULL
GROUP BY feature, label
"""
