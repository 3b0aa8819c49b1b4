"""Helpers for building SQL expression strings."""


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quoted(name: str) -> str:
    """Quote a column name that may contain dots or backticks for use in Spark."""
    return f"`{name.replace('`', '``')}`"
