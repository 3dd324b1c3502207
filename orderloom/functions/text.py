"""Column expressions for trimming, capitalizing and splitting strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    split,
    transform,
    trim,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F. Zero-width characters are not whitespace.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Matches text whose only whitespace is U+0020. Runs of printable ASCII use the regex engine's fast path.
_ONLY_PLAIN_SPACES_PATTERN = rf"\A(?>[ -~]*)(?:[^{_WHITESPACE_CHARS}](?>[ -~]*))*+\z"

# A maximal run of whitespace, and a quoted or unquoted CSV field. Both match in linear time.
_WHITESPACE_RUN_PATTERN = rf"(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]++"
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return when(text.rlike(_ONLY_PLAIN_SPACES_PATTERN), trim(text)).otherwise(
        regexp_replace(
            text, rf"\A{_WHITESPACE_RUN_PATTERN}|{_WHITESPACE_RUN_PATTERN}\z", ""
        )
    )


def split_plain(line: Column) -> Column:
    """Split a line on every comma into fields for which ``trim`` is equivalent to `strip`.

    ``trim`` is fast but only removes U+0020. The few lines with other whitespace have their fields
    stripped before splitting, which needs one check per line instead of one per field.
    """
    normalized_line = when(line.rlike(_ONLY_PLAIN_SPACES_PATTERN), line).otherwise(
        regexp_replace(
            line,
            rf"(?<![^,]){_WHITESPACE_RUN_PATTERN}|{_WHITESPACE_RUN_PATTERN}(?![^,])",
            "",
        )
    )
    return split(normalized_line, ",", -1)


def title_case(text: Column) -> Column:
    """Capitalize each run of cased letters: ``wall-art`` becomes ``Wall-Art``."""
    runs = regexp_extract_all(text, lit(f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+"), 0)
    return array_join(transform(runs, lambda run: initcap(run)), "")


def format_padded_id(prefix: str, number: Column, min_digits: int) -> Column:
    """Concatenate ``prefix`` and a non-negative ``number``, zero-padded to ``min_digits`` and never truncated."""
    text = number.cast("string")
    return concat(lit(prefix), repeat(lit("0"), min_digits - length(text)), text)


def split_quoted(line: Column) -> Column:
    """Split a CSV line on commas outside quotes; null if the quoting is malformed.

    Fields keep their enclosing quotes, so `unquote` only has to run on the fields that are used.
    """
    terminated_line = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",", -1)).when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        regexp_extract_all(terminated_line, lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a `split_quoted` field and unescape doubled quotes."""
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
