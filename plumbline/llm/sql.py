"""DuckDB SQL reference implementations of the quality-rule jobs, used to verify their results in tests."""

from plumbline.llm.quality_rules import RULES

_FAILURE_BITS = " + ".join(
    f"if({rule.fails}, {1 << bit}, 0)" for bit, rule in enumerate(RULES)
)
_RULE_BITS = ", ".join(f"('{rule.name}', {1 << bit})" for bit, rule in enumerate(RULES))

RULE_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list
    FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER run || ' ' || lead(word, 2) OVER run AS phrase
    FROM words WINDOW run AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM recurring, range(3) AS steps(step) GROUP BY doc_id
), by_word AS (
    SELECT doc_id, sum(n * length(word)) AS chars, sum(n) FILTER (regexp_matches(word, '\pL')) AS lettered,
           sum(n) FILTER (word = upper(word) AND word != lower(word)) AS capitals, max(n) AS most
    FROM (SELECT doc_id, word, count(*) AS n FROM words GROUP BY ALL) GROUP BY doc_id
), by_line AS (
    SELECT doc_id, sum(n - 1) AS copies, sum((n - 1) * length(line)) AS copied_chars
    FROM (
        SELECT doc_id, line, count(*) AS n FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM split)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY ALL
    ) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(list) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(copies, 0)::BIGINT AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words, coalesce(copied_chars, 0)::BIGINT AS dup_line_chars,
           coalesce(lettered, 0)::BIGINT AS n_letter_words, coalesce(capitals, 0)::BIGINT AS n_upper_words,
           coalesce(most, 0) AS n_top_word
    FROM split LEFT JOIN by_word USING (doc_id) LEFT JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = 0 AS kept,
       2 AS policy_version, failed_rules, dup_line_chars, n_letter_words, n_upper_words, n_top_word
FROM (SELECT *, ({_FAILURE_BITS})::BIGINT AS failed_rules FROM measured)
"""

RULE_ABLATION = f"""
SELECT policies.policy_version, rule, count(*) FILTER (failed_rules & mask = 0) AS n_kept,
       count(*) FILTER (failed_rules & flag > 0) AS n_failed,
       count(*) FILTER (failed_rules & mask = flag) AS n_regained,
       coalesce(sum(n_words) FILTER (failed_rules & mask = flag), 0)::BIGINT AS words_regained,
       bit_and(failed_rules) FILTER (failed_rules & flag > 0) AS always_with
FROM (VALUES (1, 3), (2, 255)) AS policies(policy_version, mask)
JOIN (VALUES {_RULE_BITS}) AS rules(rule, flag) ON mask & flag > 0
LEFT JOIN ({RULE_VERDICTS}) AS ledger ON true
GROUP BY policies.policy_version, rule
"""
