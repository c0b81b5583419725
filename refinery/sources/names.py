"""Safe table identifiers."""

from __future__ import annotations

from collections.abc import Sequence


def quote_part(part: str) -> str:
    """Trim a name part and quote it with backticks, doubling inner backticks.

    A blank part is an error rather than a silently different name.
    """
    if part is None:
        raise ValueError("name part must not be None")
    cleaned = str(part).strip()
    if not cleaned:
        raise ValueError("name part must not be blank")
    return "`" + cleaned.replace("`", "``") + "`"


def name_parts(*parts: str | Sequence[str]) -> list[str]:
    """All parts of a name, trimmed; a namespace of several parts may be one argument.

    ``name_parts(("lake", "sales"), "orders")`` names a table of schema
    ``sales`` in catalog ``lake``.
    """
    flat = [p for part in parts for p in ([part] if part is None or isinstance(part, str) else part)]
    return [str(p).strip() for p in flat if quote_part(p)]


def quote_name(*parts: str | Sequence[str]) -> str:
    """``namespace.table`` (or any number of parts) as a quoted identifier."""
    quoted = [quote_part(p) for p in name_parts(*parts)]
    if not quoted:
        raise ValueError("at least one name part is required")
    return ".".join(quoted)


def plain_name(*parts: str | Sequence[str]) -> str:
    """The same name without quotes, for reports."""
    return ".".join(name_parts(*parts))
