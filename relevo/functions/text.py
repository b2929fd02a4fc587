"""Column expressions for parsing, cleaning and tokenising posts.

All of them are built-in Spark SQL expressions, so they run inside the JVM
and keep whole-stage code generation; no row is handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list (181 words), as returned by
# pyspark.ml.feature.StopWordsRemover.loadDefaultStopWords("english").
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Unicode white space plus the separators U+001C-U+001F, stripped from both
# ends of a raw line before it is split on tab.
EDGE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")
# The same set as a regular expression class, read alike by Java and RE2.
_EDGE_SPACE = (r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
STRIP_PATTERN = rf"^{_EDGE_SPACE}+|{_EDGE_SPACE}+\z"

# A mention, or a link with a scheme together with the word glued to its
# front; the mention alternative wins when both could start at one place.
MENTION_OR_LINK = r"@[A-Za-z0-9]+|[A-Za-z0-9][A-Za-z0-9_]*://[^ \t\r\n\f\x0B]+"
# The same matches for Java's backtracking engine in linear time: a link can
# only start where no letter or digit precedes (any earlier start inside the
# same run would have matched first), and its word part never gives back
# characters, since ':' is not among them.  Long runs of letters, such as
# pasted blobs, are then scanned once instead of once per position.
MENTION_OR_LINK_LINEAR = (r"@[A-Za-z0-9]+|(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9_]*+"
                          r"://[^ \t\r\n\f\x0B]+")
# A kept term: three or more ASCII letters or digits.
TERM = r"[A-Za-z0-9]{3,}"
DISALLOWED_CHAR = r"[^A-Za-z0-9 \t]"
EDGE_BLANKS = r"^[ \t]+|[ \t]+\z"


def strip_line(col: Column) -> Column:
    """Remove Unicode white space and U+001C-U+001F from both ends."""
    return F.trim(col, F.lit(EDGE_CHARS))


def remove_links(col: Column) -> Column:
    """Replace mentions and scheme links by one space each."""
    return F.regexp_replace(col, MENTION_OR_LINK_LINEAR, " ")


def clean_text(col: Column) -> Column:
    """Links and mentions gone, only ASCII letters, digits, space and tab left, trimmed."""
    return F.regexp_replace(F.regexp_replace(remove_links(col), DISALLOWED_CHAR, " "),
                            EDGE_BLANKS, "")


def post_text(col: Column) -> Column:
    """The post text the models see: terms of 3+ ASCII letters or digits, one space apart."""
    return F.array_join(F.regexp_extract_all(remove_links(col), F.lit(TERM), 0), " ")


def tokenize(text: Column) -> Column:
    """Lower-case words of a post text; an empty text gives an empty list."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(F.lower(text), " "))


def remove_stop_words(words: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Words without the stop words, order and repeats kept."""
    stop = list(stop_words)
    return F.filter(words, lambda w: ~w.isin(stop))


def basket(filtered: Column) -> Column:
    """Distinct non-empty tokens, sorted by code point; never null."""
    return F.coalesce(F.array_sort(F.array_distinct(F.array_remove(filtered, ""))),
                      F.array().cast("array<string>"))


def uniform_hash(seed, col: Column) -> Column:
    """u(seed, x): first 8 hex digits of md5('<seed>:<x>') over 2^32, in [0, 1).

    The value depends only on the seed and the key, never on partitioning or
    row order, so a sample drawn with it is reproducible on any cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


# The same definitions for DuckDB, used by the SQL cross-checks of the tests.
SQL_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{STRIP_PATTERN}', '', 'g')"


def sql_post_text(expr: str) -> str:
    linkless = f"regexp_replace({expr}, '{MENTION_OR_LINK}', ' ', 'g')"
    return f"array_to_string(regexp_extract_all({linkless}, '{TERM}'), ' ')"


def sql_clean_text(expr: str) -> str:
    linkless = f"regexp_replace({expr}, '{MENTION_OR_LINK}', ' ', 'g')"
    ascii_only = f"regexp_replace({linkless}, '{DISALLOWED_CHAR}', ' ', 'g')"
    return f"regexp_replace({ascii_only}, '{EDGE_BLANKS}', '', 'g')"


def sql_tokenize(expr: str) -> str:
    return f"(CASE WHEN {expr} = '' THEN []::VARCHAR[] ELSE string_split(lower({expr}), ' ') END)"


def sql_remove_stop_words(expr: str) -> str:
    return f"list_filter({expr}, lambda w: NOT list_contains({SQL_STOP_LIST}, w))"


def sql_basket(expr: str) -> str:
    return f"list_sort(list_distinct(list_filter({expr}, lambda w: w <> '')))"


def sql_uniform_hash(seed, expr: str) -> str:
    return (f"(('0x' || substr(md5('{seed}:' || {expr}), 1, 8))::BIGINT "
            f"/ 4294967296.0)")
