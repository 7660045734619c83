"""Power spectra (squared FFT magnitudes) of keyed signals of any length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.packed import apply_numpy_udf, collect_sorted_structs
from shelfpulse.operators.groups import Groups, SplitGroups


def compute_power_spectrum(samples: DataFrame, signals: Groups) -> DataFrame:
    """Return one `(bin, power)` row per signal and bin from 1 to `length / 2 + 1`, without padding or tapering.

    `samples` must have a zero-based `index` and a `value`; the signal's `length` must be one of its grouping keys.
    """
    if isinstance(signals, SplitGroups):
        spectrum = _compute_distributed_power(samples, signals)
    else:
        packed = signals.aggregate(
            samples, samples=collect_sorted_structs("index", "value")
        )
        power = apply_numpy_udf(_power, "array<double>", "samples.value")
        spectrum = packed.select(*signals.keys, posexplode(power).alias("bin", "power"))
    return spectrum.where("bin BETWEEN 1 AND length div 2 + 1")


def _power(values):
    return np.abs(np.fft.fft(values)[: len(values) // 2 + 2]) ** 2


def _compute_distributed_power(samples: DataFrame, signals: SplitGroups) -> DataFrame:
    """Compute the power spectrum of a signal too long for one task, using three shuffles.

    Bluestein's algorithm expresses a DFT of any length as a convolution with a chirp. The convolution is laid
    out as a square matrix and computed with the four-step FFT (Bailey, 1990): transform the columns,
    transform, multiply and invert the rows, then invert the columns. A task holds one row or column at a time.
    """
    matrices = signals.by("side")
    lines = matrices.by("line")

    def apply_per_line(cells: DataFrame, func: Callable, *fields: str) -> DataFrame:
        packed = lines.aggregate(
            cells.repartition(lines.partitions, *lines.keys),
            cells=collect_sorted_structs("place", *fields),
        )
        result_col = apply_numpy_udf(
            func, "array<double>", "length", "side", "line", "cells"
        )
        return packed.select(*lines.keys, result_col.alias("numbers"))

    def transpose(results: DataFrame, *fields: str) -> DataFrame:
        exploded = results.selectExpr("*", "explode(sequence(0L, side - 1)) AS place")
        field_exprs = (
            f"numbers[int({len(fields)} * place + {offset})] AS {field}"
            for offset, field in enumerate(fields)
        )
        return exploded.selectExpr(
            *matrices.keys, "place AS line", "line AS place", *field_exprs
        )

    matrix = with_columns(samples, side="ceil(sqrt(2 * length))")
    matrix = with_columns(matrix, line="index % side", place="index div side")
    complex_fields = ("re", "im", "chirp_re", "chirp_im")
    matrix = transpose(
        apply_per_line(matrix, _transform_column, "value"), *complex_fields
    )
    matrix = transpose(
        apply_per_line(matrix, _convolve_row, *complex_fields), "re", "im"
    )
    matrix = transpose(apply_per_line(matrix, _invert_column, "re", "im"), "power")
    return matrix.selectExpr(*signals.keys, "line * side + place AS bin", "power")


def _chirp(index, length):
    # Square and take the modulus with Python integers; int64 would overflow and doubles would lose the phase.
    return np.exp(
        1j * np.pi * (index.astype(object) ** 2 % (2 * length)).astype(float) / length
    )


def _twiddle_factors(side, line):
    return np.exp(-2j * np.pi * (np.arange(side) * line) / side**2)


def _transform_column(length, side, line, cells):
    index = np.arange(side) * side + line
    signal = np.fft.fft(cells.value / _chirp(index[: len(cells.value)], length), side)
    chirp = np.fft.fft(_chirp(np.minimum(index, side**2 - index), length))
    return (
        (np.column_stack([signal, chirp]) * _twiddle_factors(side, line)[:, None])
        .view(float)
        .ravel()
    )


def _convolve_row(length, side, line, cells):
    product = np.fft.fft(cells.re + 1j * cells.im) * np.fft.fft(
        cells.chirp_re + 1j * cells.chirp_im
    )
    return (np.fft.ifft(product) / _twiddle_factors(side, line)).view(float)


def _invert_column(length, side, line, cells):
    return np.abs(np.fft.ifft(cells.re + 1j * cells.im)) ** 2
