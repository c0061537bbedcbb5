-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest([{place: i, content: words[i:i + 2]} FOR i IN range(1, len(words) - 1)], max_depth := 2)
    FROM document_words
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           length(regexp_replace(text, '\P{Lu}+', '', 'g')) AS n_capitals,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words
    FROM document_words LEFT JOIN covered USING (doc_id)
)
SELECT * EXCLUDE (lines, n_capitals),
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 10 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 2 * n_capitals <= word_chars AS kept
FROM measured
