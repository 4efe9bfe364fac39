"""DuckDB reference SQL that tests compare against, for the corpus queries expressible in SQL."""

EXACT_DUPLICATES = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, row_number() OVER ranked = 1 AS kept,
    sha256(content) AS text_sha256
FROM compared
WINDOW ranked AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

BEST_BM25_MATCHES = r"""
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '([a-z0-9]|[^\x00-\x7F])+')) AS term
    FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS length
    FROM tokens GROUP BY doc_id, term
), corpus AS (
    SELECT count(*) AS n, (SELECT count(*) FROM tokens) / count(*) AS mean_length FROM documents
), scored AS (
    SELECT q.doc_id AS query_id, d.doc_id, round(sum(
        ln(1 + (n - d.df + 0.5) / (d.df + 0.5))
        * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.length / mean_length))
    ), 6) AS score
    FROM postings AS q JOIN postings AS d USING (term), corpus
    WHERE q.doc_id % 100 = 0 GROUP BY ALL
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored QUALIFY rank <= 10
"""
