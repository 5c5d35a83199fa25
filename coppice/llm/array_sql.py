"""SQL expression builders for array columns."""

_BLOCK_SIZE = 128


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values_sql: str, step_sql: str) -> str:
    """Return SQL for an array whose element ``i`` folds the first ``i`` integers, starting at 0.

    ``step_sql`` computes the next result from the accumulator ``so_far`` and the element ``value``.
    Appending copies the array, so results are accumulated in blocks to keep long arrays cheap.
    """
    next_result_sql = let("so_far", "element_at(results, -1)", step_sql)
    block_scan_sql = (
        f"aggregate(slice(inputs, skipped + 1, {_BLOCK_SIZE}), array(element_at(done, -1)),"
        f" (results, value) -> concat(results, array({next_result_sql})))"
    )
    scan_sql = (
        f"aggregate(sequence(0, size(inputs), {_BLOCK_SIZE}), array(0),"
        f" (done, skipped) -> concat(done, slice({block_scan_sql}, 2, {_BLOCK_SIZE})))"
    )
    return let("inputs", values_sql, scan_sql)


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
