"""Column expressions. All use Spark built-in functions and run entirely in the JVM."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

P = ParamSpec("P")
T = TypeVar("T")


def reusable(build: Callable[P, T]) -> Callable[P, T]:
    """Cache an expression builder's results. Calls with a Column argument bypass the cache.

    Each operator in an expression is a JVM call, which a streaming query would otherwise repeat
    for every micro-batch. Results are shared, so callers must not mutate a returned list or dict.
    """

    @lru_cache(maxsize=128)
    def cached_build(_context: SparkContext, *args, **kwargs) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        if any(isinstance(value, Column) for value in [*args, *kwargs.values()]):
            return build(*args, **kwargs)
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def clamp(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    return F.greatest(F.least(value, F.lit(upper_bound)), F.lit(lower_bound))
