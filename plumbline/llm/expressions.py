"""SQL expression builders for per-row array operations."""

from collections.abc import Iterable

from plumbline.functions.conditions import quoted

WORD = r"[^\x20\x09-\x0D]+"


def literal(text: str) -> str:
    """Escape and quote a string, such as a regular expression, as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(texts: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, texts))


def text_or_empty(col_name: str) -> str:
    """Return SQL that casts a column to a valid UTF-8 string and replaces null with an empty string."""
    return f"make_valid_utf8(coalesce(string({quoted(col_name)}), ''))"


def let(body: str, **bindings: str) -> str:
    """Bind each name to its expression in ``body``, in order, so Spark does not re-evaluate it at every reference."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, combine: str = "{} + {}") -> str:
    """Return SQL for a prefix scan (by default, a cumulative sum) over an array of non-negative integers.

    The stride doubles on each pass, so the scan is O(n log n), whereas appending to an array would be O(n^2).
    """
    combine_expr = combine.format(
        "own", "coalesce(get(partial, place - shiftleft(1, step)), 0)"
    )
    steps = "sequence(0, int(log2(greatest(size(terms), 1))))"
    scan_expr = f"aggregate({steps}, terms, (partial, step) -> transform(partial, (own, place) -> {combine_expr}))"
    return let(scan_expr, terms=array_expr)
