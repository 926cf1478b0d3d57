"""Column expressions and small vectorised helpers shared by the operators."""

from statframe.functions.density import (
    FLOOR,
    binomial_log_density_np,
    polynomial_density,
    polynomial_density_np,
    polynomial_log_density_np,
)
from statframe.functions.formatting import format_double, format_double_array_udf, format_double_udf
from statframe.functions.rng import stream_id, uniforms

__all__ = [
    "FLOOR",
    "binomial_log_density_np",
    "format_double",
    "format_double_array_udf",
    "format_double_udf",
    "polynomial_density",
    "polynomial_density_np",
    "polynomial_log_density_np",
    "stream_id",
    "uniforms",
]
