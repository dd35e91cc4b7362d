"""What some of the corpus queries return, in DuckDB SQL with no regard for scale.

The tests compare the queries with these statements.
"""

# The columns of ``licence_findings`` that the base phrases alone decide.
BASE_LICENCE_POSITIONS_SQL = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id,
           len(words) AS n_words,
           [CASE WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
                 WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
                 WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
            FOR i IN generate_series(1, len(words))] AS found,
           [i - 1 FOR name, i IN found IF name IS NOT NULL] AS starts
    FROM split
)
SELECT doc_id,
       n_words,
       len(starts) AS n_base,
       list_min(starts) AS first_word,
       list_max(starts) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(found)), ','), '') AS base_labels
FROM placed
"""

# The columns of ``token_totals`` that are the same for every tokenizer.
CORPUS_SIZES_SQL = """
SELECT source, lang, count(*) AS n_docs, coalesce(sum(strlen(text)), 0) AS n_bytes
FROM documents
GROUP BY source, lang
"""
