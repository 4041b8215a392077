"""Argument validation that runs before any processing starts."""


def require_at_least(minimum: int, **arguments: int) -> None:
    """Raise ``ValueError`` for the first keyword argument that is below ``minimum``."""
    for name, value in arguments.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")
