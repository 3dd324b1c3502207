"""Finding and redacting credentials, with built-in functions only and without a shuffle.

Three patterns find the secrets that announce themselves. Keys of no known shape are found by the
tests in `orderloom.llm.randomness`, with false discoveries controlled in each document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    element_at,
    flatten,
    get,
    inline,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from orderloom.llm.arrays import blocks_of, let, find_matches_with_offsets
from orderloom.llm.randomness import (
    select_keys_by_fdr,
    distinct_token_p_values,
    with_randomness_tests,
)
from orderloom.llm.tasks import select_texts, sanitize_text
from orderloom.operators.reuse import add_pushdown_barrier

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"

# A token is tested whole, and so is each long run of letters and digits in it, since keys often carry a prefix.
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
_TOKEN_PART_PATTERN = "[A-Za-z0-9]{20,}"
_WORD_OR_NUMBER_PATTERN = "^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Each row's ``doc_id`` and its ``spans``: structs of ``kind``, ``start`` and exclusive ``end`` in code points.

    - ``assign``: a password, secret, token or API key, from that word to the end of a value of six or more characters;
    - ``access``: ``AKIA`` and sixteen or more capitals or digits;
    - ``hex``: twenty-four or more lower-case hexadecimal digits;
    - ``random``: any other token of twenty or more characters that the tests take for a key.

    Spans may overlap, and are ordered by start and then as listed. A null or empty text has none. Rows with
    a null or repeated id are scanned like any other, and no rows give no rows.
    """
    return _with_spans(
        select_texts(docs), false_discovery_rate, with_names=True
    ).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Put ``placeholder`` for each secret in ``text``, once for spans that overlap or touch.

    An assignment loses only its value. All rows and columns stay, and a text without secrets stays as it is,
    even if null.
    """
    scanned = _with_spans(
        docs.select(struct("*").alias("row"), sanitize_text()),
        false_discovery_rate,
        with_names=False,
    )
    redacted = array_join(_text_outside_spans(col("text"), col("spans")), placeholder)
    text = when(size("spans") > 0, redacted).otherwise(col("row.text"))
    return scanned.select(inline(array(col("row").withField("text", text))))


def _with_spans(
    rows: DataFrame, false_discovery_rate: float, with_names: bool
) -> DataFrame:
    """Add ``spans``. That of an assignment starts at its name if ``with_names``, and otherwise at its value."""

    def whole_matches(kind: str, matches: Column) -> Column:
        return transform(
            matches, lambda match: _span(kind, match["end"], F.length(match["value"]))
        )

    def assigned(match: Column) -> Column:
        span = _span(
            "assign",
            match["end"],
            F.length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2)),
        )
        return (
            span.withField("start", match["end"] - F.length(match["value"]))
            if with_names
            else span
        )

    def named(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    text = col("text")
    values = transform(find_matches_with_offsets(text, _ASSIGNMENT_PATTERN), assigned)
    by_pattern = concat(
        F.filter(values, lambda span: span["value_length"] >= _MIN_VALUE_LENGTH),
        whole_matches("access", find_matches_with_offsets(text, _ACCESS_KEY_PATTERN)),
        whole_matches("hex", find_matches_with_offsets(text, _HEX_KEY_PATTERN)),
    )
    tested = with_randomness_tests(
        rows.withColumns(
            {"known": by_pattern, "tokens": _extract_candidate_tokens(text)}
        ),
        "tokens",
    )
    tokens = col("tokens")
    keys = whole_matches(
        "random",
        select_keys_by_fdr(
            tokens, false_discovery_rate, distinct_token_p_values(tokens)
        ),
    )
    known_keys = transform(
        "known", lambda span: _span("random", span["end"], span["value_length"])
    )
    spans = transform(
        sort_array(concat("known", _array_except_by_sort(keys, known_keys))), named
    )
    return add_pushdown_barrier(
        tested.select(*rows.columns, spans.alias("spans")), "spans"
    )


def _span(kind: str, end: Column, length: Column) -> Column:
    fields = {
        "start": end - length,
        "kind": lit(KINDS.index(kind)),
        "end": end,
        "value_length": length,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _array_except_by_sort(values: Column, unwanted: Column) -> Column:
    """The distinct ``values`` that aren't ``unwanted``. It sorts, since `array_except` is quadratic on structs."""

    def marked(items: Column, wanted: bool) -> Column:
        return transform(
            items, lambda item: struct(item.alias("item"), lit(wanted).alias("wanted"))
        )

    def firsts(both: Column) -> Column:
        return F.filter(
            both,
            lambda one, at: one["wanted"]
            & ~one["item"].eqNullSafe(get(both, at - 1)["item"]),
        )

    return let(
        sort_array(concat(marked(unwanted, False), marked(values, True))), firsts
    )["item"]


def _extract_candidate_tokens(text: Column) -> Column:
    def with_parts(token: Column) -> Column:
        parts = F.filter(
            find_matches_with_offsets(token["value"], _TOKEN_PART_PATTERN),
            lambda part: part["value"] != token["value"],
        )
        placed = let(
            token["end"] - F.length(token["value"]),
            lambda start: transform(
                parts, lambda part: part.withField("end", start + part["end"])
            ),
        )
        return array_prepend(placed, token)

    tokens = flatten(
        transform(find_matches_with_offsets(text, _TOKEN_PATTERN), with_parts)
    )
    return F.filter(
        tokens, lambda token: ~token["value"].rlike(_WORD_OR_NUMBER_PATTERN)
    )


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """The stretches of ``text`` before, between and after the spans.

    With starts and ends sorted apart, a gap lies wherever the n-th end comes before the next start. Finding a
    code point means reading all before it, so the gaps are cut from an excerpt for each block of them.
    """
    froms = array_prepend(sort_array(spans["end"]), 0)
    tos = array_append(sort_array(spans["start"]), F.length(text))
    bounds = zip_with(
        froms, tos, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    gaps = F.filter(
        bounds,
        lambda gap, place: (gap["start"] < gap["end"])
        | (place == 0)
        | (place == size(spans)),
    )

    def cut(block: Column) -> Column:
        origin = block[0]["start"]
        return let(
            substring(text, origin + 1, element_at(block, -1)["end"] - origin),
            lambda excerpt: transform(
                block,
                lambda gap: substring(
                    excerpt, gap["start"] - origin + 1, gap["end"] - gap["start"]
                ),
            ),
        )

    return flatten(transform(let(gaps, blocks_of), cut))
