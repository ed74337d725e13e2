"""DuckDB SQL stating what each batch query returns, used to test the Spark plans.

Every statement reads the service's tables registered as views under their
own names (``corpus_lines``, ``saved_model``, ``typing_sessions``,
``typed_inputs``) and is written straight from the query's definition: prefix
matching is a literal ``starts_with`` test, ranks are window functions over
whole groups, splits sort whole tables. None of it shares the Spark plans'
key expansion or bucketed ranking, so agreement is a real check. Prefix
joins also compare the first character, which any prefix match implies, so
DuckDB can hash on it.

The statements are composed from common table expressions defined once
below; :func:`all_queries` maps query names to them.
"""

from __future__ import annotations

# Private-use characters that stand in for protected apostrophes and hyphens
# while English cleaning deletes other punctuation.
_KEEP_APOSTROPHE = chr(0xE000)
_KEEP_HYPHEN = chr(0xE001)

# Whitespace that is collapsed or trimmed: tab, LF, VT, FF, CR and Unicode space separators.
_WS = r"[\t\n\x0B\f\r\p{Zs}]"


def _english_tokens(text: str) -> str:
    """SQL expression: English tokens of ``text`` (lower, digits, whitespace, non-ASCII, punctuation)."""
    t = f"lower(coalesce({text}, ''))"
    t = f"regexp_replace({t}, '[0-9]+', '', 'g')"
    t = f"regexp_replace({t}, '{_WS}+', ' ', 'g')"
    t = rf"regexp_replace({t}, '[^\x01-\x7F]+', '', 'g')"
    t = rf"regexp_replace({t}, '([A-Za-z0-9_])''([A-Za-z0-9_])', '\1{_KEEP_APOSTROPHE}\2', 'g')"
    t = rf"regexp_replace({t}, '([A-Za-z0-9_])-([A-Za-z0-9_])', '\1{_KEEP_HYPHEN}\2', 'g')"
    t = rf"regexp_replace({t}, '[!-/:-@\[-`{{-~]', '', 'g')"
    t = f"replace(replace({t}, '{_KEEP_APOSTROPHE}', ''''), '{_KEEP_HYPHEN}', '-')"
    return rf"""regexp_extract_all({t}, '[^ \r\n\t.,;:''"()?!]+')"""


def _multilingual_tokens(text: str) -> str:
    """SQL expression: multilingual tokens of ``text``."""
    t = f"lower(coalesce({text}, ''))"
    t = rf"regexp_replace({t}, '[!-/:-@\[-`{{-~]', '', 'g')"
    t = f"regexp_replace({t}, '[0-9]+', '', 'g')"
    t = f"regexp_replace({t}, '{_WS}+', ' ', 'g')"
    t = rf"regexp_replace({t}, '[^\p{{L}}\p{{Nd}}_]', ' ', 'g')"
    t = f"regexp_replace({t}, 'http[^ ]*', '', 'g')"
    t = rf"regexp_replace({t}, '[^\p{{L}} ]+', '', 'g')"
    return f"regexp_extract_all({t}, '[^ ]+')"


def _grams(source: str, keys: str, min_chars: int = 3) -> str:
    """SQL: every run of 1 to 4 ``tokens`` of each row of ``source``, at least ``min_chars`` long.

    Tokens are unnested with their positions and the next three tokens are
    read with ``lead``, so long documents cost time in proportion to their length.
    """
    return f"""
    SELECT {keys}, pos, n, ngram FROM (
        SELECT {keys}, pos, k.n::INTEGER AS n,
               CASE k.n WHEN 1 THEN w1 WHEN 2 THEN w1 || ' ' || w2 WHEN 3 THEN w1 || ' ' || w2 || ' ' || w3
                        ELSE w1 || ' ' || w2 || ' ' || w3 || ' ' || w4 END AS ngram
        FROM (
            SELECT {keys}, pos, w AS w1,
                   lead(w, 1) OVER (PARTITION BY {keys} ORDER BY pos) AS w2,
                   lead(w, 2) OVER (PARTITION BY {keys} ORDER BY pos) AS w3,
                   lead(w, 3) OVER (PARTITION BY {keys} ORDER BY pos) AS w4
            FROM (SELECT {keys}, unnest(tokens) AS w, generate_subscripts(tokens, 1)::INTEGER AS pos FROM {source})
        ) p, (VALUES (1), (2), (3), (4)) k(n)
    ) WHERE ngram IS NOT NULL AND length(ngram) >= {min_chars}"""


def _all_grams(source: str, keys: str) -> str:
    """As :func:`_grams` without the length filter."""
    return _grams(source, keys, min_chars=0)


_CONTEXT = "CASE WHEN strpos({0}, ' ') = 0 THEN '' ELSE regexp_extract({0}, '^(.*) [^ ]*$', 1) END"
_LAST_WORD = "string_split({0}, ' ')[-1]"
_ORDER = "len(string_split({0}, ' '))::INTEGER"


def _annotated(source: str, extra: str = "") -> str:
    """SQL selecting ``ngram, n, frequency, prop, context, next_word`` (plus ``extra``) of ``source``."""
    return f"""
    SELECT {extra} ngram, n, frequency,
           (frequency::DOUBLE / sum(frequency) OVER (PARTITION BY {extra} n))::DOUBLE AS prop,
           {_CONTEXT.format('ngram')} AS context, {_LAST_WORD.format('ngram')} AS next_word
    FROM {source}"""


# ------------------------------------------------------------------ corpus

_CORPUS_FILE = r"^[a-z]{2}_[A-Z]{2}\.([^./]+)\.txt$"

CORPUS_CTES = rf"""
corpus AS (
    SELECT path, line_no, min(text) AS text
    FROM corpus_lines
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '{_CORPUS_FILE}')
    GROUP BY path, line_no
),
tagged AS (
    SELECT path, line_no, substr(f, 1, 2) AS lang, substr(f, 4, 2) AS country,
           substr(f, 4, 2) || '.' || regexp_extract(f, '{_CORPUS_FILE}', 1) AS source, text
    FROM (SELECT *, regexp_extract(path, '[^/]*$') AS f FROM corpus)
),
lines AS (SELECT source AS doc_id, line_no, lang, text FROM tagged),
english AS (SELECT * FROM lines WHERE lang = 'en')"""

READ_CORPUS = f"WITH {CORPUS_CTES} SELECT path, line_no, text FROM corpus"

TAG_SOURCE = f"WITH {CORPUS_CTES} SELECT path, line_no, lang, country, source, text FROM tagged"

UNION_SOURCES = f"WITH {CORPUS_CTES} SELECT doc_id, line_no, lang, text FROM lines"

CORPUS_LANGUAGES = f"WITH {CORPUS_CTES} SELECT DISTINCT lang FROM tagged"

FILTER_LANGUAGE = f"WITH {CORPUS_CTES} SELECT doc_id, line_no, lang, text FROM lines WHERE lower(lang) = lower('en')"

CORPUS_INGEST_AUDIT = rf"""
WITH per_line AS (
    SELECT path, line_no, count(*) AS copies, min(text) AS text FROM corpus_lines GROUP BY path, line_no
)
SELECT path, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines,
       (sum(copies) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE regexp_matches(text, '^{_WS}*$'))::BIGINT AS blank_lines,
       regexp_matches(regexp_extract(path, '[^/]*$'), '{_CORPUS_FILE}') AS is_corpus
FROM per_line GROUP BY path"""


def _sample_ctes(k: int, seed: int = 133) -> str:
    return f"""{CORPUS_CTES},
sampled AS (
    SELECT doc_id, line_no, lang, text FROM (
        SELECT *, row_number() OVER (
            PARTITION BY doc_id ORDER BY md5('{seed}:' || doc_id || ':' || line_no::VARCHAR), line_no) AS rn
        FROM lines)
    WHERE rn <= {k}
)"""


SAMPLE_LINES = f"WITH {_sample_ctes(500)} SELECT doc_id, line_no, lang, text FROM sampled"

_CONCAT_CTES = f"""{_sample_ctes(1000)},
documents AS (
    SELECT doc_id, min(lang) AS lang, coalesce(string_agg(text, ' ' ORDER BY line_no), '') AS text
    FROM sampled GROUP BY doc_id
)"""

CONCAT_BY_SOURCE = f"WITH {_CONCAT_CTES} SELECT doc_id, lang, text FROM documents"

_SPLIT_CTES = f"""{CORPUS_CTES},
split_lines AS (
    SELECT doc_id, line_no, rn, round_even(0.75 * count(*) OVER (), 0) AS trained,
           CASE WHEN rn <= round_even(0.75 * count(*) OVER (), 0) THEN 'train' ELSE 'test' END AS split, text
    FROM (SELECT *, row_number() OVER (
              ORDER BY md5('133:' || doc_id || ':' || line_no::VARCHAR), doc_id, line_no) AS rn
          FROM english)
)"""

TRAIN_TEST_SPLIT = f"WITH {_SPLIT_CTES} SELECT doc_id, line_no, split, text FROM split_lines"

OVERLAPPING_TRAIN_TEST_DRAWS = f"""
WITH {CORPUS_CTES},
ranked AS (
    SELECT doc_id, line_no,
           row_number() OVER (ORDER BY md5('133:train:' || doc_id || ':' || line_no::VARCHAR), doc_id, line_no) AS r_train,
           row_number() OVER (ORDER BY md5('133:test:' || doc_id || ':' || line_no::VARCHAR), doc_id, line_no) AS r_test,
           count(*) OVER () AS total
    FROM english
)
SELECT doc_id, line_no, r_train <= round_even(0.75 * total, 0) AS in_train, r_test <= round_even(0.25 * total, 0) AS in_test
FROM ranked
WHERE r_train <= round_even(0.75 * total, 0) OR r_test <= round_even(0.25 * total, 0)"""

# ----------------------------------------------------------- text, n-grams

_ENGLISH_TOKENS_CTE = f"""english_tokens AS (
    SELECT doc_id, line_no, {_english_tokens('text')} AS tokens FROM english
)"""

CLEAN_ENGLISH = f"WITH {CORPUS_CTES}, {_ENGLISH_TOKENS_CTE} SELECT doc_id, line_no, tokens FROM english_tokens"

CLEAN_MULTILINGUAL = f"""WITH {CORPUS_CTES}
SELECT doc_id, line_no, lang, {_multilingual_tokens('text')} AS tokens FROM lines"""

EXTRACT_NGRAMS = f"""WITH {CORPUS_CTES}, {_ENGLISH_TOKENS_CTE}
{_all_grams('english_tokens', 'doc_id, line_no')}"""

FILTER_TERM_LENGTH = f"""WITH {CORPUS_CTES}, {_ENGLISH_TOKENS_CTE}
{_grams('english_tokens', 'doc_id, line_no')}"""

DOC_TERM_COUNTS = f"""WITH {CORPUS_CTES}, {_ENGLISH_TOKENS_CTE}
SELECT doc_id, line_no, ngram, n, count(*)::BIGINT AS frequency
FROM ({_grams('english_tokens', 'doc_id, line_no')}) GROUP BY doc_id, line_no, ngram, n"""

_ENGLISH_COUNTS_CTES = f"""{CORPUS_CTES}, {_ENGLISH_TOKENS_CTE},
english_counts AS (
    SELECT ngram, n, count(*)::BIGINT AS frequency
    FROM ({_grams('english_tokens', 'doc_id, line_no')}) GROUP BY ngram, n
)"""

NGRAM_COUNTS = f"WITH {_ENGLISH_COUNTS_CTES} SELECT ngram, n, frequency FROM english_counts"

_LANGUAGE_COUNTS_BODY = f"""
multilingual_tokens AS (
    SELECT doc_id, line_no, lang, {_multilingual_tokens('text')} AS tokens FROM lines
),
language_counts AS (
    SELECT lang, ngram, n, count(*)::BIGINT AS frequency
    FROM ({_grams('multilingual_tokens', 'doc_id, line_no, lang')}) GROUP BY lang, ngram, n
)"""

_LANGUAGE_COUNTS_CTES = f"{CORPUS_CTES}, {_LANGUAGE_COUNTS_BODY}"

NGRAM_COUNTS_BY_LANGUAGE = f"WITH {_LANGUAGE_COUNTS_CTES} SELECT lang, ngram, n, frequency FROM language_counts"

MERGE_LANGUAGES = NGRAM_COUNTS_BY_LANGUAGE

NGRAM_COUNTS_ACROSS_LINES = f"""
WITH {CORPUS_CTES},
joined AS (
    SELECT doc_id, coalesce(string_agg(text, ' ' ORDER BY line_no), '') AS text FROM english GROUP BY doc_id
),
joined_tokens AS (SELECT doc_id, {_english_tokens('text')} AS tokens FROM joined)
SELECT ngram, n, count(*)::BIGINT AS frequency FROM ({_grams('joined_tokens', 'doc_id')}) GROUP BY ngram, n"""

_ENGLISH_MODEL_CTES = f"""{_ENGLISH_COUNTS_CTES},
english_model AS ({_annotated('english_counts')})"""

NGRAM_PROPORTIONS = f"WITH {_ENGLISH_MODEL_CTES} SELECT ngram, n, frequency, prop FROM english_model"

NGRAM_ORDER_TOTALS = f"""
WITH {_ENGLISH_COUNTS_CTES}, {_LANGUAGE_COUNTS_BODY}
SELECT 'en' AS scope, n, count(*)::BIGINT AS distinct, sum(frequency)::BIGINT AS total FROM english_counts GROUP BY n
UNION ALL
SELECT lang, n, count(*)::BIGINT, sum(frequency)::BIGINT FROM language_counts GROUP BY lang, n"""

BUILD_ENGLISH_MODEL = f"""WITH {_ENGLISH_MODEL_CTES}
SELECT ngram, n, frequency, prop, context, next_word FROM english_model"""

_SOURCE_TERMS_CTES = f"""{_CONCAT_CTES},
document_tokens AS (SELECT doc_id, lang, {_multilingual_tokens('text')} AS tokens FROM documents),
source_terms AS (
    SELECT doc_id, ngram, lang, n, count(*)::BIGINT AS frequency
    FROM ({_grams('document_tokens', 'doc_id, lang')}) GROUP BY doc_id, ngram, lang, n
),
language_documents AS (SELECT lang, count(*) AS d FROM documents GROUP BY lang),
multilingual_model AS (
    SELECT s.lang, s.ngram, s.n, sum(s.frequency)::BIGINT AS frequency,
           {_CONTEXT.format('s.ngram')} AS context, {_LAST_WORD.format('s.ngram')} AS next_word
    FROM source_terms s JOIN language_documents d ON d.lang = s.lang
    GROUP BY s.lang, s.ngram, s.n, d.d
    HAVING count(*)::DOUBLE > d.d::DOUBLE * (1.0 - 0.99)
)"""

SOURCE_TERM_COUNTS = f"WITH {_SOURCE_TERMS_CTES} SELECT doc_id, ngram, lang, n, frequency FROM source_terms"

BUILD_MULTILINGUAL_MODEL = f"""WITH {_SOURCE_TERMS_CTES}
SELECT lang, ngram, n, frequency, context, next_word FROM multilingual_model"""

PRUNE_SPARSE_TERMS = f"""
WITH {CORPUS_CTES},
multilingual_tokens AS (SELECT doc_id, line_no, lang, {_multilingual_tokens('text')} AS tokens FROM lines),
line_terms AS (
    SELECT DISTINCT doc_id, line_no, lang, ngram, n FROM ({_grams('multilingual_tokens', 'doc_id, line_no, lang')})
),
language_lines AS (SELECT lang, count(*) AS d FROM lines GROUP BY lang)
SELECT t.lang, t.ngram, t.n, count(*)::BIGINT AS doc_freq
FROM line_terms t JOIN language_lines l ON l.lang = t.lang
GROUP BY t.lang, t.ngram, t.n, l.d
HAVING count(*)::DOUBLE > l.d::DOUBLE * (1.0 - 0.99)"""

STRATIFIED_SPLIT = f"""
WITH {_LANGUAGE_COUNTS_CTES}
SELECT lang, ngram, n, frequency,
       CASE WHEN rn <= round_even(0.75 * c, 0) THEN 'train' ELSE 'test' END AS split
FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, n ORDER BY md5('133:' || lang || ':' || ngram), ngram) AS rn,
           count(*) OVER (PARTITION BY lang, n) AS c
    FROM language_counts
)"""

# ---------------------------------------------------------------- reports

TOP_NGRAMS_BY_LANGUAGE = f"""
WITH {_LANGUAGE_COUNTS_CTES}
SELECT lang, n, ngram, frequency, rk::INTEGER AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY lang, n ORDER BY frequency DESC) AS rk FROM language_counts
) WHERE rk <= 10"""

_TOP_ORDER_CTES = f"""{_ENGLISH_MODEL_CTES},
top_by_order AS (
    SELECT n, ngram, frequency, prop, next_word, rk::INTEGER AS rank FROM (
        SELECT *, rank() OVER (PARTITION BY n ORDER BY frequency DESC) AS rk FROM english_model
    ) WHERE rk <= 10
),
chart AS (
    SELECT n, next_word, mean_prop, max_prop, rows,
           row_number() OVER (PARTITION BY n ORDER BY mean_prop DESC, next_word)::INTEGER AS position
    FROM (
        SELECT n, next_word, avg(prop)::DOUBLE AS mean_prop, max(prop)::DOUBLE AS max_prop, count(*)::BIGINT AS rows
        FROM top_by_order GROUP BY n, next_word
    )
)"""

TOP_NGRAMS_BY_ORDER = f"WITH {_TOP_ORDER_CTES} SELECT n, ngram, frequency, prop, next_word, rank FROM top_by_order"

TOP_PREDICTED_WORDS = f"WITH {_TOP_ORDER_CTES} SELECT n, next_word, mean_prop, max_prop, rows, position FROM chart"

# ------------------------------------------------------------------ model

MODEL_CTES = f"""
merged AS (
    SELECT word AS ngram, {_ORDER.format('word')} AS n, sum(frequency)::BIGINT AS frequency
    FROM saved_model WHERE word IS NOT NULL AND word <> '' GROUP BY word
),
model AS ({_annotated('merged')})"""

LOAD_MODEL = f"WITH {MODEL_CTES} SELECT ngram, n, frequency, prop, context, next_word FROM model"

SAVE_MODEL = LOAD_MODEL

ANNOTATE_NGRAMS = rf"""
WITH words AS (
    SELECT DISTINCT word AS ngram, regexp_extract_all(word, '[^\t\n\x0B\f\r\p{{Zs}}]+') AS runs
    FROM saved_model WHERE word IS NOT NULL AND word <> ''
)
SELECT ngram, len(runs)::INTEGER AS n, array_to_string(list_slice(runs, 1, len(runs) - 1), ' ') AS context,
       runs[-1] AS next_word
FROM words"""

PREVIEW_MODEL = f"WITH {MODEL_CTES} SELECT ngram, n, frequency, prop, context, next_word FROM model ORDER BY ngram LIMIT 6"

FILTER_ORDER = f"WITH {MODEL_CTES} SELECT ngram, n, frequency, prop, context, next_word FROM model WHERE n = 2"

MODEL_DUPLICATE_AUDIT = """
SELECT word, count(*)::BIGINT AS rows, sum(frequency)::BIGINT AS frequency,
       count(DISTINCT n_gram)::BIGINT AS stored_orders,
       (count(DISTINCT word_to_predict) + CASE WHEN count(*) FILTER (WHERE word_to_predict IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT
           AS cased_variants
FROM saved_model WHERE word IS NOT NULL AND word <> ''
GROUP BY word HAVING count(*) >= 2"""

BEST_CONTINUATION = f"""
WITH {MODEL_CTES}
SELECT context, ngram, next_word, frequency, candidates FROM (
    SELECT context, ngram, next_word, frequency,
           row_number() OVER (PARTITION BY context ORDER BY frequency DESC, ngram) AS rn,
           count(*) OVER (PARTITION BY context)::BIGINT AS candidates
    FROM model WHERE n >= 2 AND context <> ''
) WHERE rn = 1"""

EMPTY_INPUT_SUGGESTIONS = f"""
WITH {MODEL_CTES}
SELECT ngram, frequency, prop, rk::INTEGER AS rank FROM (
    SELECT *, rank() OVER (ORDER BY frequency DESC) AS rk FROM model WHERE n = 1
) WHERE rk <= 10"""

# ----------------------------------------------------------------- inputs

INPUT_CTES = rf"""
inputs AS (SELECT DISTINCT ON (input_id) * FROM typed_inputs ORDER BY input_id),
blanks AS (
    SELECT *, (text IS NULL OR regexp_matches(text, '^{_WS}*$')) AS is_empty FROM inputs
),
normalized AS (
    SELECT input_id, session_id, seq, text, locale, is_empty, squished, lower(squished) AS key,
           CASE WHEN squished = '' THEN 0 ELSE len(string_split(squished, ' ')) END::INTEGER AS words
    FROM (
        SELECT *, CASE WHEN is_empty THEN ''
                  ELSE regexp_replace(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') END AS squished
        FROM blanks
    )
),
suffixes AS (
    SELECT input_id, l::INTEGER AS len,
           array_to_string(list_slice(string_split(key, ' '), words - l + 1, words), ' ') AS suffix
    FROM (SELECT input_id, key, words, unnest(range(words, 0, -1)) AS l FROM normalized WHERE NOT is_empty)
)"""

NORMALIZE_INPUTS = f"WITH {INPUT_CTES} SELECT input_id, squished, key, words, is_empty FROM normalized"

BACKOFF_CONTEXTS = f"WITH {INPUT_CTES} SELECT input_id, len, suffix FROM suffixes"

TYPED_INPUT_VALIDATION = rf"""
SELECT t.input_id, min(t.session_id) AS session_id, min(t.seq) AS seq, min(t.typed_at) AS typed_at,
       min(t.received_at) AS received_at, min(t.text) AS text, count(*)::BIGINT AS deliveries,
       (min(t.text) IS NULL OR regexp_matches(min(t.text), '^{_WS}*$')) AS is_empty,
       ((epoch_us(min(t.received_at)) - epoch_us(min(t.typed_at))) / 1e6)::DOUBLE AS lag_seconds,
       min(t.session_id) NOT IN (SELECT session_id FROM typing_sessions) AS orphan
FROM typed_inputs t GROUP BY t.input_id"""

_LANGUAGE_CTES = f"""{INPUT_CTES},
input_languages AS (
    SELECT input_id, session_id, locale,
           CASE WHEN regexp_matches(substr(locale, 1, 2), '^[A-Za-z]{{2}}$') THEN lower(substr(locale, 1, 2)) END AS lang
    FROM (
        SELECT i.input_id, i.session_id, coalesce(i.locale, s.locale) AS locale
        FROM inputs i LEFT JOIN typing_sessions s ON s.session_id = i.session_id
    )
)"""

INPUT_LANGUAGE_TAGGING = f"WITH {_LANGUAGE_CTES} SELECT input_id, session_id, locale, lang FROM input_languages"

# ------------------------------------------------------------- prediction

_WORD_CHAR = r"'[\p{L}\p{Nd}_]'"


def _boundary(context: str, ngram: str) -> str:
    """SQL: exactly one side of the cut after ``context`` in ``ngram`` is a word character."""
    before = f"regexp_matches(right({context}, 1), {_WORD_CHAR})"
    after = f"regexp_matches(substr({ngram}, length({context}) + 1, 1), {_WORD_CHAR})"
    return f"({before} <> {after})"


def _predict_ctes(model: str, inputs: str = "normalized", suffixes: str = "suffixes") -> str:
    """CTEs ``candidates``, ``best`` and ``predictions`` for normalized inputs against ``model``."""
    return f"""
candidates AS (
    SELECT s.input_id, s.len, s.suffix, m.ngram, m.frequency, m.next_word
    FROM {suffixes} s JOIN {model} m
      ON m.n = s.len + 1 AND left(m.ngram, 1) = left(s.suffix, 1) AND starts_with(m.ngram, s.suffix)
    WHERE {_boundary('s.suffix', 'm.ngram')}
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY input_id ORDER BY len DESC, frequency DESC, ngram) AS rn
        FROM candidates)
    WHERE rn = 1
),
predictions AS (
    SELECT i.input_id, i.squished, i.words, i.text,
           CASE WHEN i.is_empty THEN 'empty' WHEN b.input_id IS NULL THEN 'unknown'
                WHEN b.len = i.words THEN 'direct' ELSE 'backoff' END AS status,
           b.suffix AS matched_context, b.next_word, i.squished || ' ' || b.next_word AS completion
    FROM {inputs} i LEFT JOIN best b ON b.input_id = i.input_id
)"""


_PREDICTION_CTES = f"{MODEL_CTES}, {INPUT_CTES}, {_predict_ctes('model')}"

_PREDICTION_COLUMNS = "input_id, status, matched_context, next_word, completion"

MATCH_CONTEXT = f"""
WITH {MODEL_CTES}, {INPUT_CTES}
SELECT i.input_id, m.ngram, m.frequency, m.next_word
FROM normalized i JOIN model m
  ON m.n = i.words + 1 AND left(m.ngram, 1) = left(i.key, 1) AND starts_with(m.ngram, i.key)
WHERE NOT i.is_empty AND {_boundary('i.key', 'm.ngram')}"""

MATCH_PREFIX = f"""
WITH {MODEL_CTES}, {INPUT_CTES}
SELECT i.input_id, m.ngram, m.frequency, m.next_word
FROM normalized i JOIN model m
  ON m.n = i.words + 1 AND left(m.ngram, 1) = left(i.key, 1) AND starts_with(m.ngram, i.key)
WHERE NOT i.is_empty"""

PREDICT_BACKOFF = f"WITH {_PREDICTION_CTES} SELECT {_PREDICTION_COLUMNS} FROM predictions"

COMPLETE_PHRASE = f"""
WITH {_PREDICTION_CTES}
SELECT input_id, status,
       CASE status WHEN 'unknown' THEN 'Word not in dictionary' WHEN 'empty' THEN 'Start typing!'
                   ELSE squished || ' ' || next_word END AS display
FROM predictions"""

SUGGEST_TOP_K = f"""
WITH {_PREDICTION_CTES}
SELECT input_id, rk::INTEGER AS rank, ngram, next_word, frequency, prop FROM (
    SELECT p.input_id, m.ngram, m.next_word, m.frequency, m.prop,
           row_number() OVER (PARTITION BY p.input_id ORDER BY m.frequency DESC, m.ngram) AS rk
    FROM predictions p JOIN model m
      ON p.status IN ('direct', 'backoff') AND m.n = len(string_split(p.matched_context, ' ')) + 1
     AND left(m.ngram, 1) = left(p.matched_context, 1) AND starts_with(m.ngram, p.matched_context)
    WHERE {_boundary('p.matched_context', 'm.ngram')}
) WHERE rk <= 5"""

UNMATCHED_INPUTS = f"WITH {_PREDICTION_CTES} SELECT input_id, squished, words FROM predictions WHERE status = 'unknown'"

SESSION_FINAL_PREDICTIONS = f"""
WITH {_PREDICTION_CTES},
last_inputs AS (
    SELECT session_id, input_id, text FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq DESC, input_id DESC) AS rn FROM inputs)
    WHERE rn = 1
)
SELECT l.session_id, l.input_id, l.text, p.status, p.next_word, p.completion
FROM last_inputs l JOIN predictions p ON p.input_id = l.input_id"""

PREDICTION_STATUS_SUMMARY = f"""
WITH {_PREDICTION_CTES},
language_of AS (
    SELECT i.input_id,
           CASE WHEN regexp_matches(substr(coalesce(i.locale, s.locale), 1, 2), '^[A-Za-z]{{2}}$')
                THEN lower(substr(coalesce(i.locale, s.locale), 1, 2)) END AS lang
    FROM inputs i LEFT JOIN typing_sessions s ON s.session_id = i.session_id
),
counts AS (
    SELECT l.lang, p.status, count(DISTINCT p.input_id)::BIGINT AS inputs
    FROM predictions p JOIN language_of l ON l.input_id = p.input_id GROUP BY l.lang, p.status
)
SELECT lang, status, inputs, (inputs::DOUBLE / sum(inputs) OVER (PARTITION BY lang))::DOUBLE AS share FROM counts"""

PREDICT_SIMPLE = f"""
WITH {_SOURCE_TERMS_CTES}, {_LANGUAGE_CTES},
simple_candidates AS (
    SELECT i.input_id, m.lang AS model_lang, m.ngram, m.frequency, m.next_word
    FROM normalized i JOIN input_languages l ON l.input_id = i.input_id
    JOIN multilingual_model m ON m.n = i.words + 1 AND left(m.ngram, 1) = left(i.key, 1) AND starts_with(m.ngram, i.key)
         AND (l.lang IS NULL OR m.lang = l.lang)
    WHERE NOT i.is_empty
),
simple_best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY input_id ORDER BY frequency DESC, ngram, model_lang) AS rn
        FROM simple_candidates)
    WHERE rn = 1
)
SELECT i.input_id, l.lang,
       CASE WHEN i.is_empty THEN 'empty' WHEN b.input_id IS NULL THEN 'unknown' ELSE 'direct' END AS status,
       b.next_word
FROM normalized i JOIN input_languages l ON l.input_id = i.input_id
LEFT JOIN simple_best b ON b.input_id = i.input_id"""

# --------------------------------------------------------------- learning


def _delta_ctes(predictions: str = "predictions", model: str = "model") -> str:
    return rf"""
reinforced AS (
    SELECT m.ngram, m.n, count(*)::BIGINT AS delta
    FROM {predictions} p JOIN {model} m
      ON p.status = 'direct' AND m.ngram = p.text
     AND m.n = len(regexp_extract_all(p.text, '[^\t\n\x0B\f\r\p{{Zs}}]+'))
    GROUP BY m.ngram, m.n
),
learned AS (
    SELECT ngram, n, count(*)::BIGINT AS delta FROM (
        SELECT array_to_string(list_slice(string_split(lower(squished), ' '), 1, i), ' ') AS ngram, i::INTEGER AS n
        FROM (SELECT squished, unnest(range(1, words + 1)) AS i FROM {predictions} WHERE status = 'unknown')
    ) GROUP BY ngram, n
),
updated_counts AS (
    SELECT ngram, {_ORDER.format('ngram')} AS n, sum(frequency)::BIGINT AS frequency FROM (
        SELECT ngram, frequency FROM {model}
        UNION ALL SELECT ngram, delta FROM reinforced
        UNION ALL SELECT ngram, delta FROM learned
    ) GROUP BY ngram
),
updated AS ({_annotated('updated_counts')})"""


_LEARNING_CTES = f"{_PREDICTION_CTES}, {_delta_ctes()}"

REINFORCE = f"WITH {_LEARNING_CTES} SELECT ngram, n, delta FROM reinforced"

LEARN_UNKNOWN = f"WITH {_LEARNING_CTES} SELECT ngram, n, delta FROM learned"

UPDATE_MODEL = f"WITH {_LEARNING_CTES} SELECT ngram, n, frequency, prop, context, next_word FROM updated"

SESSION_END_MODEL_UPDATE = (
    UPDATE_MODEL.replace(
        "inputs AS (SELECT DISTINCT ON (input_id) * FROM typed_inputs ORDER BY input_id)",
        "inputs AS (SELECT DISTINCT ON (input_id) * FROM typed_inputs WHERE session_id IN "
        "(SELECT session_id FROM typing_sessions WHERE ended_at IS NOT NULL) ORDER BY input_id)",
    )
)

# ------------------------------------------------------------- evaluation


def _evaluation_ctes(percent: int = 100) -> str:
    """CTEs up to ``scored``, with a model of the first ``percent`` of the training lines."""
    return f"""{_SPLIT_CTES},
chosen_lines AS (
    SELECT * FROM split_lines WHERE split = 'test' OR rn <= round_even({percent} * trained::DOUBLE / 100, 0)
),
split_tokens AS (SELECT doc_id, line_no, split, {_english_tokens('text')} AS tokens FROM chosen_lines),
split_grams AS ({_grams('split_tokens', 'doc_id, line_no, split')}),
train_counts AS (SELECT ngram, n, count(*)::BIGINT AS frequency FROM split_grams WHERE split = 'train' GROUP BY ngram, n),
train_model AS ({_annotated('train_counts')}),
cases AS (
    SELECT ngram, n, count(*)::BIGINT AS frequency,
           CASE WHEN n = 1 THEN ngram ELSE {_CONTEXT.format('ngram')} END AS context
    FROM split_grams WHERE split = 'test' GROUP BY ngram, n
),
case_contexts AS (
    SELECT context AS input_id, context AS squished, len(string_split(context, ' '))::INTEGER AS words,
           context AS text, false AS is_empty
    FROM (SELECT DISTINCT context FROM cases)
),
case_suffixes AS (
    SELECT input_id, l::INTEGER AS len,
           array_to_string(list_slice(string_split(input_id, ' '), words - l + 1, words), ' ') AS suffix
    FROM (SELECT input_id, words, unnest(range(words, 0, -1)) AS l FROM case_contexts)
),
{_predict_ctes('train_model', 'case_contexts', 'case_suffixes')},
scored AS (
    SELECT c.ngram, c.n, c.frequency, p.completion, coalesce(p.completion = c.ngram, false) AS correct
    FROM cases c LEFT JOIN predictions p ON p.input_id = c.context
),
by_order AS (
    SELECT n::INTEGER AS n, count(*)::BIGINT AS cases, count(*) FILTER (WHERE correct)::BIGINT AS correct,
           (count(*) FILTER (WHERE correct)::DOUBLE / count(*))::DOUBLE AS accuracy
    FROM scored GROUP BY n
)"""

_EVALUATION_CTES = _evaluation_ctes()

TRAINING_SIZE_ACCURACY = " UNION ALL ".join(
    f"""SELECT * FROM (WITH {_evaluation_ctes(percent)}
SELECT {percent}::INTEGER AS percent, (SELECT count(*) FROM chosen_lines WHERE split = 'train')::BIGINT AS train_lines,
       count(*)::BIGINT AS cases, count(*) FILTER (WHERE correct)::BIGINT AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE correct))::DOUBLE / count(*) END AS accuracy
FROM scored)"""
    for percent in (10, 25, 50, 100)
)

_PHRASE_CTES = """steps AS (
    SELECT *, lag(key) OVER (PARTITION BY session_id ORDER BY seq, input_id) AS before FROM normalized
),
phrases AS (
    SELECT *, sum(CASE WHEN before <> '' AND NOT is_empty AND starts_with(key, before) THEN 0 ELSE 1 END)
                  OVER (PARTITION BY session_id ORDER BY seq, input_id) AS phrase
    FROM steps
),
finished AS (
    SELECT *, first_value(key) OVER (PARTITION BY session_id, phrase ORDER BY seq DESC, input_id DESC) AS final
    FROM phrases
)"""

_TYPED_CTES = f"""{_PHRASE_CTES},
typed_phrases AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id, phrase ORDER BY seq DESC, input_id DESC) AS back FROM phrases)
    WHERE back = 1 AND NOT is_empty
)"""

LIVE_PREDICTION_ACCURACY = f"""
WITH {_PREDICTION_CTES}, {_PHRASE_CTES},
typed_next AS (
    SELECT p.status, lower(p.next_word) = string_split(substr(f.final, length(f.key) + 2), ' ')[1] AS hit
    FROM finished f JOIN predictions p ON p.input_id = f.input_id
    WHERE NOT f.is_empty AND starts_with(f.final, f.key || ' ')
)
SELECT status, count(*)::BIGINT AS cases, count(*) FILTER (WHERE hit)::BIGINT AS hits,
       ((count(*) FILTER (WHERE hit))::DOUBLE / count(*))::DOUBLE AS accuracy
FROM typed_next GROUP BY status"""

EVALUATION_CASES = f"WITH {_EVALUATION_CTES} SELECT ngram, n, frequency, context FROM cases"

SCORE_TEST_SET = f"WITH {_EVALUATION_CTES} SELECT ngram, n, frequency, completion, correct FROM scored"

ACCURACY = f"""WITH {_EVALUATION_CTES}
SELECT count(*)::BIGINT AS cases, count(*) FILTER (WHERE correct)::BIGINT AS correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE correct))::DOUBLE / count(*) END AS accuracy
FROM scored"""

ACCURACY_BY_ORDER = f"WITH {_EVALUATION_CTES} SELECT n, cases, correct, accuracy FROM by_order"

HOLDOUT_EVALUATION_JOB = f"""WITH {_EVALUATION_CTES}
SELECT n, cases, correct, accuracy FROM by_order
UNION ALL
SELECT 0, count(*)::BIGINT, count(*) FILTER (WHERE correct)::BIGINT,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE correct))::DOUBLE / count(*) END
FROM scored"""

# ----------------------------------------------------------- end to end

MULTILINGUAL_REPORT_JOB = f"""
WITH {_SOURCE_TERMS_CTES}
SELECT lang, n, ngram, frequency, rk::INTEGER AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY lang, n ORDER BY frequency DESC) AS rk FROM multilingual_model
) WHERE rk <= 10"""



def _best_words(model: str) -> str:
    return f"""
    SELECT context, next_word FROM (
        SELECT *, row_number() OVER (PARTITION BY context ORDER BY frequency DESC, ngram) AS rn FROM {model} WHERE n >= 2 AND context <> '')
    WHERE rn = 1"""


RETRAINING_JOB = f"""
WITH {_ENGLISH_MODEL_CTES}, {MODEL_CTES},
old_words AS ({_best_words('model')}),
new_words AS ({_best_words('english_model')})
SELECT coalesce(o.context, w.context) AS context, o.next_word AS old_word, w.next_word AS new_word
FROM old_words o FULL JOIN new_words w ON w.context = o.context
WHERE o.next_word IS DISTINCT FROM w.next_word"""

MULTILINGUAL_PREDICTION_JOB = f"""
WITH {_LANGUAGE_COUNTS_CTES}, {_LANGUAGE_CTES},
own_candidates AS (
    SELECT s.input_id, s.len, s.suffix, m.ngram, m.frequency
    FROM suffixes s JOIN input_languages l ON l.input_id = s.input_id
    JOIN language_counts m ON m.n = s.len + 1 AND left(m.ngram, 1) = left(s.suffix, 1) AND starts_with(m.ngram, s.suffix)
         AND (l.lang IS NULL OR m.lang = l.lang)
    WHERE {_boundary('s.suffix', 'm.ngram')}
),
own_best AS (
    SELECT *, {_LAST_WORD.format('ngram')} AS next_word FROM (
        SELECT *, row_number() OVER (PARTITION BY input_id ORDER BY len DESC, frequency DESC, ngram) AS rn
        FROM own_candidates)
    WHERE rn = 1
)
SELECT i.input_id, l.lang,
       CASE WHEN i.is_empty THEN 'empty' WHEN b.input_id IS NULL THEN 'unknown'
            WHEN b.len = i.words THEN 'direct' ELSE 'backoff' END AS status,
       b.suffix AS matched_context, b.next_word, i.squished || ' ' || b.next_word AS completion
FROM normalized i JOIN input_languages l ON l.input_id = i.input_id LEFT JOIN own_best b ON b.input_id = i.input_id"""

NGRAM_COVERAGE = f"""
WITH {_LANGUAGE_COUNTS_CTES},
running AS (
    SELECT lang, n, row_number() OVER (PARTITION BY lang, n ORDER BY frequency DESC, ngram) AS taken,
           sum(frequency) OVER (PARTITION BY lang, n ORDER BY frequency DESC, ngram) AS covered,
           count(*) OVER (PARTITION BY lang, n) AS distinct_ngrams, sum(frequency) OVER (PARTITION BY lang, n) AS total
    FROM language_counts
)
SELECT lang, n, percent::INTEGER AS percent, min(taken)::BIGINT AS ngrams,
       min(distinct_ngrams)::BIGINT AS distinct_ngrams, min(total)::BIGINT AS total
FROM running, (VALUES (50), (90)) p(percent)
WHERE 100 * covered >= percent * total GROUP BY lang, n, percent"""


DEPLOYMENT_MODEL_JOB = f"""
WITH {_ENGLISH_MODEL_CTES},
answers AS ({_best_words('english_model')})
SELECT a.context, len(string_split(a.context, ' '))::INTEGER AS words, a.next_word
FROM answers a LEFT JOIN answers b ON strpos(a.context, ' ') > 0 AND b.context = substr(a.context, strpos(a.context, ' ') + 1)
WHERE b.next_word IS DISTINCT FROM a.next_word"""

WORD_COMPLETION_JOB = rf"""
WITH {MODEL_CTES}, {INPUT_CTES},
typing AS (SELECT input_id FROM normalized WHERE NOT is_empty AND NOT regexp_matches(text, '{_WS}$')),
candidates AS (
    SELECT s.input_id, s.len, {_LAST_WORD.format('m.ngram')} AS word,
           row_number() OVER (PARTITION BY s.input_id ORDER BY s.len DESC, m.frequency DESC, m.ngram) AS rn
    FROM suffixes s JOIN typing USING (input_id)
    JOIN model m ON m.n = s.len AND left(m.ngram, 1) = left(s.suffix, 1) AND starts_with(m.ngram, s.suffix)
)
SELECT i.input_id, CASE WHEN t.input_id IS NOT NULL THEN {_LAST_WORD.format('i.key')} END AS typed, c.word,
       (c.len - 1)::INTEGER AS context_words
FROM normalized i LEFT JOIN typing t USING (input_id) LEFT JOIN candidates c ON c.input_id = i.input_id AND c.rn = 1"""

PHRASE_LEARNING_JOB = f"""
WITH {MODEL_CTES}, {_LANGUAGE_CTES}, {_TYPED_CTES},
phrase_tokens AS (
    SELECT p.input_id, {_english_tokens('p.text')} AS tokens
    FROM typed_phrases p JOIN input_languages l ON l.input_id = p.input_id WHERE l.lang = 'en'
),
summed AS (
    SELECT ngram, sum(frequency)::BIGINT AS frequency FROM (
        SELECT ngram, frequency FROM model
        UNION ALL SELECT ngram, 1 FROM ({_grams('phrase_tokens', 'input_id')})
    ) GROUP BY ngram
),
ordered AS (SELECT *, {_ORDER.format('ngram')} AS n FROM summed)
SELECT ngram, n, frequency, (frequency::DOUBLE / sum(frequency) OVER (PARTITION BY n))::DOUBLE AS prop,
       {_CONTEXT.format('ngram')} AS context, {_LAST_WORD.format('ngram')} AS next_word
FROM ordered"""

SESSION_LANGUAGE_JOB = f"""
WITH {CORPUS_CTES}, {INPUT_CTES}, {_TYPED_CTES},
corpus_words AS (SELECT lang, unnest({_multilingual_tokens('text')}) AS word FROM lines),
counts AS (SELECT word, lang, count(*) AS c FROM corpus_words GROUP BY word, lang),
totals AS (SELECT lang, sum(c) AS total, (SELECT count(DISTINCT word) FROM counts) AS v FROM counts GROUP BY lang),
typed_words AS (SELECT session_id, unnest({_multilingual_tokens('text')}) AS word FROM typed_phrases),
known AS (SELECT * FROM typed_words WHERE word IN (SELECT word FROM counts)),
scores AS (
    SELECT k.session_id, t.lang, count(*) AS words, sum(ln((coalesce(c.c, 0) + 1) / (t.total + t.v))) AS score
    FROM known k CROSS JOIN totals t LEFT JOIN counts c ON c.word = k.word AND c.lang = t.lang GROUP BY k.session_id, t.lang
),
best AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY round(score, 9) DESC, lang) AS rn FROM scores)
SELECT s.session_id, CASE WHEN regexp_matches(left(p.locale, 2), '^[A-Za-z]{{2}}$') THEN lower(left(p.locale, 2)) END AS locale_lang,
       b.lang AS text_lang, coalesce(b.words, 0)::BIGINT AS words
FROM (SELECT DISTINCT session_id FROM typed_inputs) s LEFT JOIN typing_sessions p ON p.session_id = s.session_id
LEFT JOIN best b ON b.session_id = s.session_id AND b.rn = 1"""


def all_queries() -> dict[str, str]:
    """Query name to DuckDB SQL over the tables registered as views."""
    return {
        "read_corpus": READ_CORPUS,
        "tag_source": TAG_SOURCE,
        "union_sources": UNION_SOURCES,
        "corpus_languages": CORPUS_LANGUAGES,
        "filter_language": FILTER_LANGUAGE,
        "corpus_ingest_audit": CORPUS_INGEST_AUDIT,
        "sample_lines": SAMPLE_LINES,
        "concat_by_source": CONCAT_BY_SOURCE,
        "train_test_split": TRAIN_TEST_SPLIT,
        "overlapping_train_test_draws": OVERLAPPING_TRAIN_TEST_DRAWS,
        "clean_english": CLEAN_ENGLISH,
        "clean_multilingual": CLEAN_MULTILINGUAL,
        "extract_ngrams": EXTRACT_NGRAMS,
        "filter_term_length": FILTER_TERM_LENGTH,
        "doc_term_counts": DOC_TERM_COUNTS,
        "ngram_counts": NGRAM_COUNTS,
        "ngram_counts_by_language": NGRAM_COUNTS_BY_LANGUAGE,
        "merge_languages": MERGE_LANGUAGES,
        "ngram_counts_across_lines": NGRAM_COUNTS_ACROSS_LINES,
        "ngram_proportions": NGRAM_PROPORTIONS,
        "ngram_order_totals": NGRAM_ORDER_TOTALS,
        "build_english_model": BUILD_ENGLISH_MODEL,
        "source_term_counts": SOURCE_TERM_COUNTS,
        "build_multilingual_model": BUILD_MULTILINGUAL_MODEL,
        "prune_sparse_terms": PRUNE_SPARSE_TERMS,
        "stratified_split": STRATIFIED_SPLIT,
        "top_ngrams_by_language": TOP_NGRAMS_BY_LANGUAGE,
        "top_ngrams_by_order": TOP_NGRAMS_BY_ORDER,
        "top_predicted_words": TOP_PREDICTED_WORDS,
        "load_model": LOAD_MODEL,
        "save_model": SAVE_MODEL,
        "annotate_ngrams": ANNOTATE_NGRAMS,
        "preview_model": PREVIEW_MODEL,
        "filter_order": FILTER_ORDER,
        "model_duplicate_audit": MODEL_DUPLICATE_AUDIT,
        "best_continuation": BEST_CONTINUATION,
        "empty_input_suggestions": EMPTY_INPUT_SUGGESTIONS,
        "normalize_inputs": NORMALIZE_INPUTS,
        "backoff_contexts": BACKOFF_CONTEXTS,
        "typed_input_validation": TYPED_INPUT_VALIDATION,
        "input_language_tagging": INPUT_LANGUAGE_TAGGING,
        "match_context": MATCH_CONTEXT,
        "match_prefix": MATCH_PREFIX,
        "predict_backoff": PREDICT_BACKOFF,
        "complete_phrase": COMPLETE_PHRASE,
        "suggest_top_k": SUGGEST_TOP_K,
        "unmatched_inputs": UNMATCHED_INPUTS,
        "session_final_predictions": SESSION_FINAL_PREDICTIONS,
        "prediction_status_summary": PREDICTION_STATUS_SUMMARY,
        "predict_simple": PREDICT_SIMPLE,
        "reinforce": REINFORCE,
        "learn_unknown": LEARN_UNKNOWN,
        "update_model": UPDATE_MODEL,
        "evaluation_cases": EVALUATION_CASES,
        "score_test_set": SCORE_TEST_SET,
        "accuracy": ACCURACY,
        "accuracy_by_order": ACCURACY_BY_ORDER,
        "holdout_evaluation_job": HOLDOUT_EVALUATION_JOB,
        "english_model_job": BUILD_ENGLISH_MODEL,
        "multilingual_report_job": MULTILINGUAL_REPORT_JOB,
        "english_report_job": TOP_PREDICTED_WORDS,
        "batch_prediction_job": PREDICT_BACKOFF,
        "batch_learning_job": UPDATE_MODEL,
        "session_end_model_update": SESSION_END_MODEL_UPDATE,
        "multilingual_prediction_job": MULTILINGUAL_PREDICTION_JOB,
        "live_prediction_accuracy": LIVE_PREDICTION_ACCURACY,
        "retraining_job": RETRAINING_JOB,
        "deployment_model_job": DEPLOYMENT_MODEL_JOB,
        "word_completion_job": WORD_COMPLETION_JOB,
        "phrase_learning_job": PHRASE_LEARNING_JOB,
        "session_language_job": SESSION_LANGUAGE_JOB,
        "training_size_accuracy": TRAINING_SIZE_ACCURACY,
        "ngram_coverage": NGRAM_COVERAGE,
        "stream_predict": PREDICT_BACKOFF,
    }
