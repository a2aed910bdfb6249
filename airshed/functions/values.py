"""SQL expression builders for validating and rounding measurements."""


def is_finite(value: str) -> str:
    """Exclude null, NaN and infinity. Spark orders NaN above infinity, so two bounds suffice."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def is_usable(value: str) -> str:
    """Check that a value is finite and non-negative. Feeds use negatives for missing readings."""
    return f"({value} >= 0 AND {value} < double('inf'))"


def settled(mean: str) -> str:
    """Round a mean to six decimal places so that summation order does not affect comparisons."""
    return f"round({mean}, 6)"
