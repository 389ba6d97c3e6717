"""SQL expression helpers for operators that derive several values from one text column."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer

from tidecast.functions.sql import literal, quoted


def sanitize_text(column: str) -> str:
    """Build SQL that converts a column to valid UTF-8 and replaces null with an empty string."""
    return f"make_valid_utf8(coalesce(string({quoted(column)}), ''))"


def ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def let(bindings: Mapping[str, str], body: str) -> str:
    """Build a SQL let expression that evaluates each binding once, in order.

    Bound names shadow columns of the same name, so they never conflict.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def named_struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
        + ")"
    )


def running(array_expr: str, combine: str = "{} + {}") -> str:
    """Build SQL for an O(n log n) prefix scan, by default a cumulative sum, over an array of non-negative numbers."""
    step = combine.format(
        "partial", "coalesce(get(partials, place - shiftleft(1, level)), 0)"
    )
    return let(
        {"terms": array_expr},
        f"""aggregate(sequence(0, int(log2(greatest(size(terms), 1)))), terms,
                      (partials, level) -> transform(partials, (partial, place) -> {step}))""",
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    Using a generator stops Catalyst from inlining the expensive struct into every downstream filter and field access.
    """
    fields = inline_outer(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def stash_columns(df: DataFrame, text_col: str) -> DataFrame:
    """Rename the input columns by position to avoid collisions with intermediate columns.

    Also adds the original text as ``given`` and the sanitized text as ``body``.
    """
    aliases = (f"input_{i}" for i in range(len(df.columns)))
    return df.selectExpr("*", quoted(text_col), sanitize_text(text_col)).toDF(
        *aliases, "given", "body"
    )


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, new_columns: Mapping[str, str]
) -> DataFrame:
    """Restore the columns of ``original_df`` and append ``new_columns``, dropping originals of the same name."""
    replaced_names = {name.lower() for name in new_columns}
    restored = [
        (name, f"input_{i}")
        for i, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    ]
    return stashed_df.selectExpr(
        *(
            f"{expr} AS {quoted(name)}"
            for name, expr in [*restored, *new_columns.items()]
        )
    )


def restore_and_replace_spans(
    stashed_df: DataFrame,
    original_df: DataFrame,
    text_col: str,
    spans_expr: str,
    placeholder: str = "",
) -> DataFrame:
    """Restore the columns of ``original_df`` and replace each span in the text with ``placeholder``.

    ``spans_expr`` is a SQL expression for an array of structs with ``start`` and ``end`` code point offsets.
    Overlapping spans are merged, and a text with no spans is returned unchanged.
    """

    # UTF-32 allows O(1) access by code point. Prefix each slice with a BOM so that a BOM in the text is preserved.
    def slice_text(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    prev_end = "coalesce(get(reach, i - 1), 0)"
    bindings = {
        "wide": "encode(body, 'UTF-32')",
        "reach": running("transform(cuts, c -> c.end)", "greatest({}, {})"),
    }
    segment = f"if(c.start < {prev_end}, '', {slice_text(prev_end, 'c.start')} || {literal(placeholder)})"
    suffix = slice_text("element_at(reach, -1)", "length(body)")
    replaced_text = let(
        bindings, f"array_join(transform(cuts, (c, i) -> {segment}), '') || {suffix}"
    )
    text_expr = let(
        {"cuts": f"sort_array({spans_expr})"},
        f"if(size(cuts) = 0, given, {replaced_text})",
    )
    columns = (
        text_expr if name.lower() == text_col.lower() else f"input_{i}"
        for i, name in enumerate(original_df.columns)
    )
    return stashed_df.selectExpr(*columns).toDF(*original_df.columns)
