"""Bivariate aggregates. Each returns null if either column is constant or nearly constant."""

MIN_SPAN = 1e-6


def _if_both_vary(x: str, y: str, result: str) -> str:
    return f"if(least(max({x}) - min({x}), max({y}) - min({y})) >= {MIN_SPAN}D, {result}, NULL)"


def pearson(x: str, y: str) -> str:
    """Return the Pearson correlation. Spark's ``corr`` raises on a constant column in ANSI mode."""
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    return _if_both_vary(x, y, f"try_divide(covar_pop({x}, {y}), {stddev_product})")


def slope(x: str, y: str) -> str:
    """Return the slope of the least-squares regression of ``y`` on ``x``."""
    return _if_both_vary(x, y, f"try_divide(covar_pop({x}, {y}), var_pop({x}))")
