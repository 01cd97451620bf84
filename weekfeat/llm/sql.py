"""DuckDB equivalents of the corpus queries expressible in SQL. They compare all pairs, so keep tables small."""

from weekfeat.llm.url_filter import DEFAULT_URL_VOCABULARY

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x20\x09-\x0D]+"

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), '{_UPPER}', '{_LOWER}') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           list_sort(list_distinct(regexp_extract_all(lower(url_decode(coalesce(url, ''))), '\\pL+'))) AS words
    FROM pages),
rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')),
fitting AS (
    SELECT page_id, arg_max({{name: r.host || r.path, verdict: r.verdict}}, length(r.host || r.path)) AS best
    FROM parts p JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    GROUP BY page_id),
terms AS (
    SELECT *, list_filter(words, lambda w: w IN {tuple(DEFAULT_URL_VOCABULARY.strict)}) AS strict_terms,
           list_filter(words, lambda w: w IN {tuple(DEFAULT_URL_VOCABULARY.soft)}) AS soft_terms
    FROM parts),
weighed AS (
    SELECT *, coalesce(list_sum(list_transform(soft_terms, lambda w: (MAP {dict(DEFAULT_URL_VOCABULARY.soft)})[w])), 0)::DOUBLE
              AS soft_weight
    FROM terms)
SELECT page_id, host, path, best.name AS rule,
       coalesce(best.verdict,
                if(len(strict_terms) > 0 OR (len(soft_terms) >= 2 AND soft_weight >= 2), 'block', 'allow')) AS verdict,
       strict_terms, soft_terms, soft_weight
FROM weighed LEFT JOIN fitting USING (page_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{_UPPER}', '{_LOWER}'), '{_WORD}') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed QUALIFY place < n OR n = 1),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT one, other FROM shared s JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * s.n >= 80 * (a.n + b.n - s.n)),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

BACKOFF_SCORES = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(lower(text), '{_WORD}') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM split),
trigrams AS (
    SELECT *, lag(w3, 2) OVER text AS w1, lag(w3) OVER text AS w2 FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
others AS (
    SELECT doc_id, place, greatest(count(*) OVER () - 1, 1) AS c0, count(*) OVER (PARTITION BY w3) - 1 AS c1,
           if(place > 1, count(*) OVER (PARTITION BY w2, w3) - 1, 0) AS c2,
           if(place > 2, count(*) OVER (PARTITION BY w1, w2, w3) - 1, 0) AS c3
    FROM trigrams),
scores AS (
    SELECT doc_id, CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text
                        WHEN c2 > 0 THEN c2 / lag(c1) OVER text * pow(0.4, least(place, 3) - 2)
                        WHEN c1 > 0 THEN c1 / c0 * pow(0.4, least(place, 3) - 1)
                        ELSE pow(0.4, least(place, 3)) / c0 END AS score
    FROM others WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words, coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""
