"""DuckDB reference versions of the corpus queries expressible in SQL. Tests compare the results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
later AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

LINE_DEDUP = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS place,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')),
runs AS (
    SELECT doc_id, place, width, string_agg(line, chr(10)) OVER ahead AS run,
           sum(n_words) OVER ahead AS run_words
    FROM counted, range(1, 4) AS widths(width)
    WINDOW ahead AS (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = width),
later AS (
    SELECT doc_id, place, width FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
        AND (width = 3 OR run_words > 50 OR count(DISTINCT doc_id) OVER (PARTITION BY run) >= 5)),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + width)) AS place, 1 AS gone FROM later),
rebuilt AS (
    SELECT doc_id, count(place) AS n_lines, count(gone) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS rest
    FROM lines LEFT JOIN (SELECT doc_id, line_no, place FROM counted) USING (doc_id, line_no)
         LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
       rest AS text
FROM documents LEFT JOIN rebuilt USING (doc_id)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT
           AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10"""
