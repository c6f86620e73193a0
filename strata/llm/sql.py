"""Reference DuckDB SQL that tests use to validate the SQL-expressible parts of query results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SIZES_BY_SOURCE = f"""
SELECT doc_id, len({_WORDS}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""

QUALITY_MEASURES = rf"""
WITH split AS (
         SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
                regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
         FROM documents),
     placed AS (SELECT doc_id, unnest(words) word, unnest(range(len(words))) place FROM split),
     runs AS (
         SELECT doc_id, place, list(word) OVER (
                    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) run
         FROM placed QUALIFY len(run) = 5),
     twice AS (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
     covered AS (
         SELECT doc_id, count(DISTINCT position) AS n
         FROM (SELECT doc_id, unnest(range(place, place + 5)) AS position FROM twice) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

SECRET_COUNTS = r"""
SELECT doc_id,
       len([value FOR value IN regexp_extract_all(coalesce(text, ''),
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            2) IF length(value) >= 8]) AS n_assign,
       len(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{12,}')) AS n_access,
       len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{32,}')) AS n_hex
FROM documents"""
