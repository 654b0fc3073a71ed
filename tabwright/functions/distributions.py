"""Upper tail probabilities of the chi-squared and F distributions, which Spark SQL lacks.

The series and continued fractions follow Abramowitz and Stegun (6.1.41, 6.5.29 and 6.5.31) and DiDonato
and Morris (1992), evaluated from the last term to the first with SQL ``aggregate``. The F tail avoids
catastrophic cancellation, so it retains precision at any row count.
"""

from __future__ import annotations

import math

_STIRLING_SHIFT = 8


def _bind_values(body: str, **bindings: str) -> str:
    """Bind named expressions in ``body``, in order, so each is evaluated once instead of inlined at every use."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array(DOUBLE({expr})), {name} -> {body})[0]"
    return body


def _fold(shape: str, last_index: int, initial: str, step: str) -> str:
    """Fold ``step`` into accumulator ``_t`` as ``_i`` descends from a ``shape``-dependent bound to ``last_index``."""
    return f"aggregate(sequence(INT(100 + 10 * sqrt({shape})), {last_index}, -1), {initial}, (_t, _i) -> {step})"


def _stirling_tail(z: str) -> str:
    z_squared = f"pow({z}, 2)"
    return f"(1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * {z_squared})) / {z_squared}) / {z_squared}) / ({z})"


def _log_gamma(x: str) -> str:
    rising_factorial = " * ".join(f"(_z - {i})" for i in range(1, _STIRLING_SHIFT + 1))
    stirling = f"(_z - 0.5D) * ln(_z) - _z + {math.log(2 * math.pi) / 2}D + {_stirling_tail('_z')}"
    return _bind_values(
        f"{stirling} - ln({rising_factorial})", _z=f"{x} + {_STIRLING_SHIFT}"
    )


def _log_beta(a: str, b: str) -> str:
    """Return SQL for log-beta, subtracting the two large log-gamma values term by term to preserve precision."""
    shift_correction = " + ".join(
        f"log1p(_s / (_y - {i}))" for i in range(1, _STIRLING_SHIFT + 1)
    )
    tail_diff = f"{_stirling_tail('_y + _s')} - {_stirling_tail('_y')}"
    log_gamma_diff = f"(_y - 0.5D) * log1p(_s / _y) + _s * ln(_y + _s) - _s + {tail_diff} - ({shift_correction})"
    return _bind_values(
        f"{_log_gamma('_s')} - ({log_gamma_diff})",
        _s=f"least({a}, {b})",
        _y=f"greatest({a}, {b}) + {_STIRLING_SHIFT}",
    )


def chi2_tail(statistic: str, dof: str) -> str:
    """Return SQL for the probability that a chi-squared variable exceeds ``statistic``."""
    series = _fold("_a", 1, "1D", "1 + _t * _x / (_a + _i)")
    continued_fraction = _fold(
        "_a", 1, "0D", "_i * (_a - _i) / (_x + 2 * _i + 1 - _a + _t)"
    )
    tail = _bind_values(
        f"IF(_x < _a + 1, 1 - _scale / _a * {series}, _scale / (_x + 1 - _a + {continued_fraction}))",
        _a=f"({dof}) / 2",
        _x=f"({statistic}) / 2",
        _scale=f"exp(_a * ln(_x) - _x - {_log_gamma('_a')})",
    )
    return f"CASE WHEN {statistic} <= 0 THEN 1D WHEN {statistic} > 0 THEN {tail} END"


def f_tail(statistic: str, dof_between: str, dof_within: str) -> str:
    """Return SQL for the probability that an F variable with the given degrees of freedom exceeds ``statistic``."""

    def incomplete_beta_sql(a: str, b: str, x: str, one_minus_x: str) -> str:
        """Return the continued fraction for the regularized incomplete beta function at ``x``."""
        odd = f"({a} + 2 * _i - 1)"
        next_odd = f"({a} + 2 * _i + 1)"
        first_term = f"IF(_i = 0, 0D, _i + _i * ({b} - _i) * {x} / {odd})"
        second_term = f"({a} + _i) * ({a} * {one_minus_x} - {b} * {x} + 1 + _i * (1 + {one_minus_x})) / {next_odd}"
        numerator = f"({a} + _i) * ({a} + {b} + _i) * (_i + 1) * ({b} - _i - 1) * pow({x} / {next_odd}, 2)"
        return "_scale / " + _fold(
            "least(_p, _q)",
            0,
            "DOUBLE('inf')",
            f"{first_term} + {second_term} + {numerator} / _t",
        )

    direct = incomplete_beta_sql("_p", "_q", "_u", "_v")
    complement = incomplete_beta_sql("_q", "_p", "_v", "_u")
    tail = _bind_values(
        f"IF(_r > (_q + 1) / (_p + 1), {direct}, 1 - {complement})",
        _p=f"({dof_within}) / 2",
        _q=f"({dof_between}) / 2",
        _r=f"({statistic}) * _q / _p",
        _u="1 / (1 + _r)",
        _v="_r / (1 + _r)",
        _scale=f"exp(-_p * log1p(_r) - _q * log1p(1 / _r) - {_log_beta('_p', '_q')})",
    )
    return f"CASE WHEN {statistic} <= 0 THEN 1D WHEN {statistic} > 0 THEN {tail} END"
