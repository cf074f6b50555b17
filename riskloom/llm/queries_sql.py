"""Naive DuckDB reference queries for the corpus jobs that can be expressed in SQL. IDs must be unique."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
  FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
  SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
reached(doc_id, node) AS (
  SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, n AS n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
phrases AS (
  SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
    unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
  FROM split, widths WHERE NOT is_item OR width = least(len(words), 13)),
hits AS (
  SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
  FROM phrases d JOIN phrases b USING (phrase) WHERE b.is_item AND NOT d.is_item),
found AS (
  SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGES = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
passages AS (
  SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
    unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS passage
  FROM split),
repeats AS (SELECT doc_id, start FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
places AS (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
  FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
  sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

HARD_NEGATIVES = """
WITH vectors AS (
  SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike,
    list_inner_product(a.vector, c.vector)::BIGINT AS score
  FROM vectors a JOIN vectors c ON a.vec_id != c.vec_id WHERE a.vec_id % 100 = 0),
positives AS (
  FROM scores WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
  (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
  n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score QUALIFY rank <= 5
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
grams AS (
  SELECT lang,
    unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
  FROM split, range(1, 6) AS widths(width)),
counts AS (SELECT lang, phrase, count(*) AS f FROM grams GROUP BY ALL HAVING f >= 100),
candidates AS (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE len(words) > 1),
contained AS (
  SELECT lang, array_to_string(words[i:j], ' ') AS part, a AS longer
  FROM candidates, range(1, 6) AS firsts(i), range(1, 6) AS lasts(j)
  WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)),
cuts AS (
  SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
  WHERE NOT EXISTS (FROM contained o WHERE o.lang = c.lang AND part = phrase AND longer >= a)),
scored AS (
  SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r, n,
    (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
  FROM cuts c JOIN totals USING (lang)
  JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
  JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
