"""Standard normal distribution functions as Spark expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, least, log, signum, sqrt, when

# Numerator and denominator coefficients, highest power first, of the three rational functions in
# Wichura (1988), "Algorithm AS 241: The Percentage Points of the Normal Distribution".
_CENTRAL_COEFFICIENTS = (
    (2509.0809287301226727, 5226.4952788528545610),
    (33430.575583588128105, 28729.085735721942674),
    (67265.770927008700853, 39307.895800092710610),
    (45921.953931549871457, 21213.794301586595867),
    (13731.693765509461125, 5394.1960214247511077),
    (1971.5909503065514427, 687.18700749205790830),
    (133.14166789178437745, 42.313330701600911252),
    (3.3871328727963666080, 1.0),
)
_TAIL_COEFFICIENTS = (
    (7.7454501427834140764e-4, 1.0507500716444168432e-9),
    (2.2723844989269184583e-2, 5.4759380849953449460e-4),
    (2.4178072517745061177e-1, 1.5198666563616457197e-2),
    (1.2704582524523683826, 1.4810397642748007459e-1),
    (3.6478483247632046050, 6.8976733498510000455e-1),
    (5.7694972214606914055, 1.6763848301838038494),
    (4.6303378461565452959, 2.0531916266377588219),
    (1.4234371107496835773, 1.0),
)
_FAR_TAIL_COEFFICIENTS = (
    (2.0103343992922881327e-7, 2.0442631033899397856e-15),
    (2.7115555687434875782e-5, 1.4215117583164458887e-7),
    (1.2426609473880784386e-3, 1.8463183175100546818e-5),
    (2.6532189526576123093e-2, 7.8686913114561325910e-4),
    (2.9656057182850489123e-1, 1.4875361290850614853e-2),
    (1.7848265399172913358, 1.3692988092273580531e-1),
    (5.4637849111641143699, 5.9983220655588793769e-1),
    (6.6579046435011037772, 1.0),
)


def _evaluate_rational(coefficients: Sequence[tuple[float, float]], x: str) -> Column:
    numerator = denominator = "0D"
    for numerator_coef, denominator_coef in coefficients:
        numerator = f"({numerator} * ({x}) + {numerator_coef!r}D)"
        denominator = f"({denominator} * ({x}) + {denominator_coef!r}D)"
    return expr(f"{numerator} / {denominator}")


def with_normal_quantile(
    df: DataFrame, probability: Column, output_col: str
) -> DataFrame:
    """Add the standard normal quantile of `probability`, accurate to about 16 digits."""
    p = col("_p")
    offset = col("_offset")
    tail_depth = col("_depth")
    quantile = (
        when(
            F.abs(offset) <= 0.425,
            offset
            * _evaluate_rational(
                _CENTRAL_COEFFICIENTS, "0.180625D - _offset * _offset"
            ),
        )
        .when(
            tail_depth <= 5,
            signum(offset) * _evaluate_rational(_TAIL_COEFFICIENTS, "_depth - 1.6D"),
        )
        .otherwise(
            signum(offset) * _evaluate_rational(_FAR_TAIL_COEFFICIENTS, "_depth - 5D")
        )
    )
    return (
        df.withColumn("_p", probability)
        .withColumns({"_offset": p - 0.5, "_depth": sqrt(-log(least(p, 1 - p)))})
        .withColumn(output_col, quantile)
        .drop("_p", "_offset", "_depth")
    )


def normal_density(z: Column) -> Column:
    """Return the standard normal density at `z`."""
    return exp(-0.5 * z * z) / math.sqrt(math.tau)
