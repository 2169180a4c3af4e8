"""Shared argument validation helpers."""


def require_positive(**sizes: int) -> None:
    """Raise ``ValueError`` if any of the named sizes is less than 1."""
    for name, size in sizes.items():
        if size < 1:
            raise ValueError(f"{name} must be at least 1, not {size}")
