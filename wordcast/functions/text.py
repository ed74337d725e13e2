"""Column expressions for cleaning, tokenizing and describing text.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the expressions run inside the JVM (mostly inside
whole-stage code generation) and can be pushed into any plan.

Two cleaning rule sets exist:

* English rules: lower-case, drop ASCII digits, collapse whitespace, drop
  every non-ASCII character, then drop ASCII punctuation except an apostrophe
  or hyphen that sits between two word characters. Tokens are split on
  space, CR, LF, tab and ``. , ; : ' " ( ) ? !`` - so ``don't`` becomes the
  two tokens ``don`` and ``t``.
* Multilingual rules: lower-case, drop ASCII punctuation and digits, collapse
  whitespace, turn every non-word character into a space, drop ``http``
  runs, then keep only Unicode letters and spaces. Tokens are split on
  spaces.

Both are presets (:data:`ENGLISH_STEPS`, :data:`MULTILINGUAL_STEPS`) of
:func:`clean`, which applies any sequence of ``Column -> Column`` steps;
:func:`tokens` adds a token pattern.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that is collapsed or trimmed: tab, LF, VT, FF, CR and every
# Unicode space separator (which includes the ordinary space).
WHITESPACE = r"[\t\n\x0B\f\r\p{Zs}]"

# All ASCII punctuation: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"

# Characters that split English tokens: space, CR, LF, tab and . , ; : ' " ( ) ? !
ENGLISH_TOKEN = r"""[^ \r\n\t.,;:'"()?!]+"""

# A word character for the English protection step: ASCII letter, digit or underscore.
_ASCII_WORD = "[A-Za-z0-9_]"

# A word character for word boundaries and multilingual cleaning:
# a Unicode letter, a Unicode digit or an underscore.
UNICODE_WORD = r"[\p{L}\p{Nd}_]"
UNICODE_NON_WORD = r"[^\p{L}\p{Nd}_]"

# Private-use stand-ins for protected marks. Non-ASCII characters are deleted
# before protection, so the text cannot already contain them.
_KEEP_APOSTROPHE = "\ue000"
_KEEP_HYPHEN = "\ue001"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of whitespace by one space, without trimming."""
    return F.regexp_replace(_as_col(c), WHITESPACE + "+", " ")


def squish(c: Column | str) -> Column:
    """Trim whitespace at both ends and collapse inner runs to one space.

    Null stays null; callers decide how to treat it.
    """
    trimmed = F.regexp_replace(_as_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")
    return collapse_whitespace(trimmed)


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    col = _as_col(c)
    return col.isNull() | col.rlike(f"^{WHITESPACE}*$")


Step = Callable[[Column], Column]


def lower_case(t: Column) -> Column:
    """Unicode lower case."""
    return F.lower(t)


def drop_digits(t: Column) -> Column:
    """Delete ASCII digits."""
    return F.regexp_replace(t, "[0-9]+", "")


def drop_non_ascii(t: Column) -> Column:
    """Delete every character outside U+0001..U+007F (no transliteration)."""
    return F.regexp_replace(t, r"[^\x01-\x7F]+", "")


def drop_punctuation(t: Column) -> Column:
    """Delete ASCII punctuation, joining what it separated (``end.Start`` becomes one word)."""
    return F.regexp_replace(t, ASCII_PUNCTUATION, "")


def drop_punctuation_keep_inner_marks(t: Column) -> Column:
    """Delete ASCII punctuation except an apostrophe or hyphen between two ASCII word characters.

    Apostrophes are protected first, then hyphens. Each scan runs left to
    right and consumes the right-hand character, so matches never overlap:
    ``a-b-c`` keeps only its first hyphen.
    """
    t = F.regexp_replace(t, f"({_ASCII_WORD})'({_ASCII_WORD})", f"$1{_KEEP_APOSTROPHE}$2")
    t = F.regexp_replace(t, f"({_ASCII_WORD})-({_ASCII_WORD})", f"$1{_KEEP_HYPHEN}$2")
    t = F.regexp_replace(t, ASCII_PUNCTUATION, "")
    return F.translate(t, _KEEP_APOSTROPHE + _KEEP_HYPHEN, "'-")


def non_word_to_space(t: Column) -> Column:
    """Replace each character that is not a Unicode letter, digit or underscore with a space."""
    return F.regexp_replace(t, UNICODE_NON_WORD, " ")


def drop_http_runs(t: Column) -> Column:
    """Delete each ``http`` with the run of non-space characters after it."""
    return F.regexp_replace(t, "http[^ ]*", "")


def keep_letters(t: Column) -> Column:
    """Delete every character that is neither a Unicode letter nor a space."""
    return F.regexp_replace(t, r"[^\p{L} ]+", "")


# The English rule set, in order.
ENGLISH_STEPS: tuple[Step, ...] = (
    lower_case,
    drop_digits,
    collapse_whitespace,
    drop_non_ascii,
    drop_punctuation_keep_inner_marks,
)

# The multilingual rule set, in order.
MULTILINGUAL_STEPS: tuple[Step, ...] = (
    lower_case,
    drop_punctuation,
    drop_digits,
    collapse_whitespace,
    non_word_to_space,
    drop_http_runs,
    keep_letters,
)


def clean(c: Column | str, steps: Sequence[Step]) -> Column:
    """Apply cleaning steps to a text column, in order."""
    return reduce(lambda t, step: step(t), steps, _as_col(c))


def tokens(c: Column | str, steps: Sequence[Step], token_pattern: str) -> Column:
    """Tokens of cleaned text: the runs matching ``token_pattern``; null or empty text gives an empty array."""
    cleaned = F.coalesce(clean(c, steps), F.lit(""))
    return F.regexp_extract_all(cleaned, F.lit(token_pattern), F.lit(0))


def clean_english(c: Column | str) -> Column:
    """Apply the English cleaning steps in order (see module docstring)."""
    return clean(c, ENGLISH_STEPS)


def english_tokens(c: Column | str) -> Column:
    """Tokens of English-cleaned text; null or empty text gives an empty array."""
    return tokens(c, ENGLISH_STEPS, ENGLISH_TOKEN)


def clean_multilingual(c: Column | str) -> Column:
    """Apply the multilingual cleaning steps in order (see module docstring)."""
    return clean(c, MULTILINGUAL_STEPS)


def multilingual_tokens(c: Column | str) -> Column:
    """Tokens of multilingual-cleaned text; null or empty text gives an empty array."""
    return tokens(c, MULTILINGUAL_STEPS, "[^ ]+")


def english_words(c: Column | str) -> Column:
    """The :func:`english_tokens` as one string, separated by one or more spaces.

    It takes fewer and cheaper passes than the cleaned text: an apostrophe
    between word characters splits tokens, so it becomes a space at once.
    """
    inner = f"(?<={_ASCII_WORD}%s)({_ASCII_WORD}%s?)"
    t = F.regexp_replace(F.lower(_as_col(c)), r"[\t\n\x0B\f\r\p{Zs}&&[^ ]]", " ")
    # Digits and everything beyond ASCII, as one range: Java matches a union of classes ten times slower.
    t = F.regexp_replace(t, r"[^\x01-/:-\x7F]+", "")
    # The right-hand character and a mark after it are consumed, so matches never overlap.
    t = F.regexp_replace(t, "'" + inner % ("'", "'"), " $1")
    t = F.regexp_replace(t, "-" + inner % ("-", "-"), f"{_KEEP_HYPHEN}$1")
    t = F.regexp_replace(t, ASCII_PUNCTUATION + "+", "")
    return F.coalesce(F.translate(t, _KEEP_HYPHEN, "-"), F.lit(""))


def multilingual_words(c: Column | str) -> Column:
    """The :func:`multilingual_tokens` as one string, separated by one or more spaces."""
    t = F.regexp_replace(F.lower(_as_col(c)), r"[!-/:-@\[-`{-~0-9]+", "")
    t = F.regexp_replace(t, r"http[\p{L}\p{Nd}]*", "")
    t = F.regexp_replace(t, r"\p{Nd}+", "")
    return F.coalesce(F.regexp_replace(t, r"[^\p{L} ]+", " "), F.lit(""))


def word_runs(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, in order."""
    return F.regexp_extract_all(F.coalesce(_as_col(c), F.lit("")), F.lit(f"[^\\t\\n\\x0B\\f\\r\\p{{Zs}}]+"), F.lit(0))


def space_words(c: Column | str) -> Column:
    """Words of squished text split on single spaces; empty text has none."""
    col = _as_col(c)
    return F.when(F.coalesce(col, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(col, " ")
    )


def ngram_order(ngram: Column | str) -> Column:
    """Number of space-separated tokens of a well-formed n-gram."""
    return (F.size(F.split(_as_col(ngram), " "))).cast("int")


def ngram_context(ngram: Column | str) -> Column:
    """The n-gram without its last token; '' for a single token."""
    col = _as_col(ngram)
    return F.when(F.instr(col, " ") == 0, F.lit("")).otherwise(
        F.regexp_extract(col, "^(.*) [^ ]*$", 1)
    )


def leading_words(ngram: Column | str, count: Column) -> Column:
    """The first ``count`` space-separated tokens of an n-gram, '' for none.

    Where the order is known, this gives the context several times faster than :func:`ngram_context`.
    """
    return F.call_function("substring_index", _as_col(ngram), F.lit(" "), count)


def ngram_last_word(ngram: Column | str) -> Column:
    """The last space-separated token of an n-gram."""
    return F.substring_index(_as_col(ngram), " ", -1)


def seeded_md5(seed: int | str, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed:part1:part2...`` (numbers in decimal)."""
    cols = [F.lit(str(seed))] + [_as_col(p).cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def seeded_md5_tagged(seed: int | str, tag: str, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of ``seed:tag:part1:...``; separates independent draws."""
    return seeded_md5(seed, F.lit(tag), *parts)


def locale_language(locale: Column | str) -> Column:
    """First two characters of a locale, lower-cased, when both are ASCII letters."""
    col = _as_col(locale)
    head = F.substring(col, 1, 2)
    return F.when(head.rlike("^[A-Za-z]{2}$"), F.lower(head))
