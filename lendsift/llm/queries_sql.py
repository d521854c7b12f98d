"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from lendsift.llm import quality

_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

ARCHIVED_PAGES = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['{_BASE32_DIGITS}'[('0b' || substr(bits, place, 5))::INT + 1]
            FOR place IN range(1, 160, 5)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

_FAILED_RULES = ", ".join(
    f"""CASE WHEN n_words >= {rule.min_words} AND {rule.measure} / nullif({rule.per or 1}, 0)
             NOT BETWEEN {rule.at_least} AND '{rule.at_most}'::DOUBLE THEN '{rule.name}' END"""
    for rule in quality.RULES
)

QUALITY_VERDICTS = f"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{quality.WORD}') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '{quality.WORD}')] AS lines
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word = lag(word) OVER in_order AS is_echo,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) FROM repeats),
measures AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '{quality.SYMBOL}')) AS n_symbols,
           len(regexp_extract_all(body, '\\p{{Lu}}')) AS n_capitals,
           len([1 FOR word IN words IF lower(word) IN {quality.ALL_STOP_WORDS}]) AS n_stop_words,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '{quality.BULLET_LINE}')])
               AS n_bullet_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '{quality.ELLIPSIS_LINE}')])
               AS n_ellipsis_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = parts.doc_id) AS n_repeat_words,
           (SELECT count(*) FROM windows WHERE windows.doc_id = parts.doc_id AND is_echo)
               AS n_echo_words
    FROM parts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM (SELECT *, concat_ws(',', {_FAILED_RULES}) AS failed_rules FROM measures)
"""
